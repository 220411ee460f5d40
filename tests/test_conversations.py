"""Conversations of the broker feed, for several orders of arrival.  All
messages here are made up for the test."""

import json
import os
import random
import tempfile
from datetime import datetime, timedelta

from conftest import raw_frame
from voyage_ledger.plans import catalog
from voyage_ledger.streaming.conversations import Conversations, broker_conversations

START = datetime(2023, 5, 1, 9, 30)
FORMS = ("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S", "%a, %d %b %Y %H:%M:%S +0000")


def conversations(messages, pause):
    """The definition: messages is {id: (domain, time)}."""
    found = []
    for domain, at in sorted(messages.values()):
        if found and found[-1][0] == domain and at - found[-1][2] <= pause:
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([domain, at, at, 1])
    return [tuple(f) for f in found]


def line(message_id, sender, received_at):
    return json.dumps({"message_id": message_id, "received_at": received_at, "from": sender, "subject": "s", "body": "b"})


def arrive(spark, landing, lines, part):
    rows = [{"feed_file": part, "line_no": i, "line": text} for i, text in enumerate(lines)]
    raw_frame(spark, "broker_feed", rows).coalesce(1).write.parquet(f"{landing}/{part}")


def test_any_order_of_arrival_gives_the_same_conversations(spark):
    """Copies come with different times; the stream stops between batches."""
    draw = random.Random(1)
    copies, first = [], {}
    for i in range(60):
        domain = draw.choice(["a.example", "a.example", "b.example"])
        for _ in range(draw.choice([1, 1, 3])):
            at = START + timedelta(hours=draw.randrange(1500))
            first[f"M{i}"] = min(first.get(f"M{i}", (domain, at)), (domain, at))
            copies.append(line(f"M{i}", f"desk@{domain.upper()}", at.strftime(draw.choice(FORMS))))
    draw.shuffle(copies)
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="conversations-")
    for part in range(2):
        arrive(spark, landing, copies[part::2], str(part))
        got = broker_conversations(spark, f"{landing}/*", out)
    assert sorted(tuple(r) for r in got.collect()) == conversations(first, timedelta(hours=24))


def test_a_late_message_joins_two_conversations_and_reasons_go_when_a_copy_is_readable(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="conversations-")
    arrive(spark, landing, [line("1", "x@a.example", "2023-05-01T00:00:00Z"), line("2", "x@a.example", "2023-05-03 00:00:00"),
                            line("3", "x@a.example", "soon"), line("4", "nobody", "2023-05-01T00:00:00Z")], "early")
    assert broker_conversations(spark, f"{landing}/*", out).count() == 2
    left_out = Conversations(spark, out).left_out
    assert {tuple(r) for r in left_out.read().collect()} == {("3", "no readable time"), ("4", "no domain")}
    arrive(spark, landing, [line("3", "x@a.example", "Tue, 02 May 2023 00:00:00 +0000")], "late")
    assert [tuple(r) for r in broker_conversations(spark, f"{landing}/*", out).collect()] == [
        ("a.example", datetime(2023, 5, 1), datetime(2023, 5, 3), 3)]
    assert [r.message_id for r in left_out.read().collect()] == ["4"]


def test_whole_feed(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    first = {}
    for r in catalog.read_broker_messages(spark, folder).collect():
        text = (r.received_at or "").strip()
        domain = r.from_addr.rpartition("@")[2].strip().lower() if "@" in (r.from_addr or "") else ""
        for form in FORMS:
            try:
                at = datetime.strptime(text, form)
            except ValueError:
                continue
            if domain:
                first[r.message_id] = min(first.get(r.message_id, (domain, at)), (domain, at), key=lambda m: m[::-1])
    got = sorted(tuple(r) for r in catalog.broker_conversations(spark, folder).collect())
    assert got == conversations(first, timedelta(hours=24)) and got
