import hashlib
import re

import pytest

from voyage_ledger.llm.queries import secret_findings
from voyage_ledger.llm.regex_trigrams import trigram_query
from voyage_ledger.llm.secret_scan import RULES, find_secrets, mask_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
#: Invented credentials, whole and broken, made up for the test.
MADE_UP = [
    None, "", "no secret here", "password = hunter", "PASSWORD: 'hunter22' and token=\"abc\"", "secret=token:abcdefgh",
    "é\U0001f600 api_key=0123456789abcdef0123456789 ApiKey : zzzzzz", "AKIA" + "A1" * 8 + " AKIAAKIA" + "B" * 9,
    "deadbeef" * 4 + "g" + "0" * 23 + "x" + "1" * 24, "ghp_" + "a" * 36, "xoxb-" + "1" * 12, "AIza" + "b" * 35,
    "-----BEGIN RSA PRIVATE KEY-----\nMII", "token=abcdef " * 300,
]


def plainly(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_findings_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(MADE_UP)), "doc_id long, text string")
    for r in find_secrets(docs).collect():
        assert [tuple(s) for s in r.secrets if s.kind_no < 3] == plainly(r.text)
    kinds = {s.kind for r in find_secrets(docs).collect() for s in r.secrets}
    assert kinds == {rule.kind for rule in RULES} - {"signed"}


def test_table_equals_plain_search(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    for r in secret_findings(spark, f"{data_dir}/sf0.01").collect():
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in plainly(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_masking(spark):
    docs = spark.createDataFrame(
        [(1, "a token=" + "0a" * 16 + " b password=hunter22"), (2, None)], "doc_id long, text string")
    assert [r.text for r in mask_secrets(find_secrets(docs)).orderBy("doc_id").collect()] == ["a [secret] b [secret]", None]


def test_private_keys_are_masked_whole(spark):
    """Keys made up for the test: whole, encrypted, on one line, escaped, quoted, cut off, and the bare marker."""
    begin, end, full = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", ["MIIx+/" * 10 + "AbCd"] * 900
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    cases = [("\n".join([begin, *full, "Qk0=", end]), ""), ("\r\n".join([begin, *fields, *full, "Qk0=", end]), ""),
             (" ".join([begin, *full, "Qk0=", end]), ""), ("\\n".join([begin, *full, "Qk0=", end]), ""),
             ("\n> ".join([begin, *full, "Qk0="]), ""), ("\n".join([begin, *fields, *full, "Qk0="]), ""),
             ("\n".join([begin, "MII"]), ""), ("\\n".join([begin, *full, "Qk0="]), ""), (begin, " opens a key."),
             (begin, "\nPlain words follow here."), ("\n".join([begin, *full]), "\nPlain words follow here.")]
    docs = spark.createDataFrame([(i, f"a {key}{rest}\nThe end.") for i, (key, rest) in enumerate(cases)],
                                 "doc_id long, text string")
    got = [r.text for r in mask_secrets(find_secrets(docs)).orderBy("doc_id").collect()]
    assert got == [f"a [secret]{rest}\nThe end." for _, rest in cases]


@pytest.mark.parametrize(("pattern", "query"), [
    ("abcd", [["abc", "bcd"]]), ("ab[0-9]+cd", []), ("(abc|xyz)+", []), ("(abc|xyz)q?", [["abc"], ["xyz"]]),
])
def test_trigram_queries(pattern, query):
    got = trigram_query(pattern)
    assert (sorted(sorted(way) for way in got[0]) if got else []) == query
