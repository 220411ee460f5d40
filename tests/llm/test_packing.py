import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from voyage_ledger.llm.packing import pack_documents
from voyage_ledger.llm.tokens import Encoder
from voyage_ledger.llm.words import slices

import pyarrow as pa

ODD = ["", None, " ", "It's 'tis don't,'s can't5", "A,B;c--d 123 4.5", "é ≮ …ok“yes”", "x" * 9000,
       "café ÉTÉ 中文 \U0001f600!", "a <|endoftext|> b", "we'll're '' 'é n° x_y \x1c\x00z"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_encoder_equals_tokenizer(spark, data_dir, vocabulary):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    plain, encoder = Tokenizer.from_str(vocabulary), Encoder(vocabulary)
    for piece in slices(pa.array(texts), 50_000):
        ids, first = encoder.encode(piece)
        for i in range(len(first) - 1):
            expected = plain.encode(texts[piece.first + i] or "", add_special_tokens=False).ids
            assert ids[first[i] : first[i + 1]].tolist() == expected


def test_every_token_is_packed_once(spark, vocabulary):
    pick = random.Random(2)
    texts = ODD + [" ".join(pick.choice(["sea", "port", "7"]) for _ in range(pick.randrange(6000))) for _ in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = pack_documents(docs, vocabulary).collect()
    plain = Tokenizer.from_str(vocabulary)
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.length * 4 == len(r.ids) > 0
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc, text in enumerate(texts):
        parts = sorted(by_doc[doc], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
        assert {r.doc_tokens for r in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
        filled = sum(r.length for r in parts)
        assert filled <= 4096 and filled & (filled - 1) == 0


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
