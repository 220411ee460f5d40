"""Structured Streaming ingestion: the broker feed, running port-cost totals
and the latest demurrage claim per voyage, each checkpointed so a restart
neither loses nor repeats input."""
