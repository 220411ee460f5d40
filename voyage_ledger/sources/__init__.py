"""Readers and writers: raw exports, the broker e-mail feed, tracker
workbooks and the published mart."""
