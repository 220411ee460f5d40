import random
import re
from collections import Counter

from voyage_ledger.llm.line_rules import clean_lines


def plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside))


def measured(rows):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}


def test_statistics_equal_plain_counts(spark, data_dir):
    pick = random.Random(4)
    texts = [None, "", " \n\n ", "a", "a a a a", "x\ny\nx\n \n", "a b c a b c", "é ü | # \x0bz", "\r\n".join("ab" * 9)]
    texts += [" ".join(pick.choice("abcd") for _ in range(pick.randrange(60))) for _ in range(60)]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    rows = list(enumerate(texts))
    got = clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert measured(got) == {doc: plainly(text) for doc, text in rows}


def test_a_long_line_may_mention_a_phrase(spark):
    """Made-up texts: an article on one line that names a privacy policy, and notices of both lengths."""
    article = " ".join(f"word{k}" for k in range(60)) + " changed its privacy policy. " + " ".join(f"more{k}" for k in range(60))
    notices = ["See our privacy policy.", "Terms of use, terms of service, privacy policy; all rights reserved. " * 4]
    docs = spark.createDataFrame([(1, article), (2, "\n".join([article, *notices]))], "doc_id long, text string")
    got = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert got[1].kept and got[1].clean_text == got[2].clean_text == article


def test_lines_fall_and_texts_follow(spark):
    """Made-up pages: prose, prose with a menu and a licence line, and mostly noise."""
    prose = "\n".join(" ".join(f"word{i}x{k}" for i in range(20)) + "." for k in range(8))
    menu = "Home | News | Fleet | Ports | Contact"
    noise = "\n".join(" ".join(f"w{i}{k}$$$ ###" for i in range(20)) for k in range(8))
    docs = spark.createDataFrame(
        [(1, prose, "x"), (2, f"{menu}\n{prose}\nLicensed under the Apache License.", "x"), (3, f"{noise}\n{prose}", "x"),
         (4, "short.", "x"), (5, "go on " * 60, "x"), (6, None, "x")], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert {k: (r.base_failed, r.kept) for k, r in got.items()} == {
        1: (False, True), 2: (False, True), 3: (False, False), 4: (True, False), 5: (True, False), 6: (True, False)}
    assert got[1].clean_text == got[2].clean_text == prose and got[6].clean_text == ""
