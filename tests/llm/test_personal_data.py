import hashlib
import re
import time

from voyage_ledger.llm.personal_data import find_personal_data, sure_spans
from voyage_ledger.llm.queries import personal_data_findings

#: Invented addresses and numbers, made up for the test.
MADE_UP = [
    None, "", "nothing 12 here", "a.b+c@x-y.example.com.d@z.org, @q @@ a@b", "é 10.0.0.256 10.1.2.3.4 0001.2.3.255 1.2.3",
    "4111 1111-1111 1111 and 4111111111111112, 1" + "0" * 4500, "+1 (743) 555-3824 +44 20 +123456789012345678",
    "+49 4111111111111111", "call (743) 555-3824 now", "ann @ mail.example.com",
]


def luhn(d):
    return sum(int(x) if i % 2 == 0 else sum(map(int, str(2 * int(x)))) for i, x in enumerate(reversed(d))) % 10 == 0


def plainly(text):
    text, digits = text or "", lambda s: re.sub("[^0-9]", "", s)
    short = lambda p: len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
    found = [(m, "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m, "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(map(short, m[0].split(".")))]
    found += [(m, "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m, "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return [(m.start(), m.end(), kind) for m, kind in found]


def test_sure_spans_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(MADE_UP)), "doc_id long, text string")
    for r in find_personal_data(docs).collect():
        assert [tuple(s) for s in r.sure_spans] == plainly(r.text)


def test_table_equals_plain_search_and_model_stays_beside(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    for r in personal_data_findings(spark, f"{data_dir}/sf0.01").collect():
        listed = [f"{kind}:{a}:{b}" for a, b, kind in plainly(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(filter(None, r.spans.split(",")))


def test_model_finds_less_strict_forms(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    asked = spark.createDataFrame([(-1, "call (743) 555-3824 now"), (-2, "the years 1999, 2004 and 2010")], known.schema)
    got = {r.doc_id: r for r in find_personal_data(known.union(asked)).filter("doc_id < 0").collect()}
    assert [(s.kind, s.start, s.stop) for s in got[-1].more_spans] == [("phone", 5, 19)]
    assert got[-2].more_spans == [] and got[-2].sure_spans == []


def test_a_million_digits_are_read_at_once():
    began = time.monotonic()
    assert sure_spans("1" * 1_000_000 + " 10.0.0.1") == [(1_000_001, 1_000_009, "ip")]
    assert time.monotonic() - began < 10
