"""From raw documents to training sequences.

Each stage is a function of (spark, docs, folder) that works on what the stage
before has kept; all but the last return the columns of `docs`.  `run` applies
them to the documents of a landing folder and writes every stage's result to
the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage_ledger.llm.decontaminate import find_contamination
from voyage_ledger.llm.line_rules import passing_documents
from voyage_ledger.llm.near_dedup import drop_near_duplicates
from voyage_ledger.llm.packing import pack_documents
from voyage_ledger.llm.queries import read_table, vocabulary
from voyage_ledger.llm.secret_scan import find_secrets, mask_secrets
from voyage_ledger.session import work_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Each document's text, and its other columns out of the reach of operators
    that add some of their own."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def _unpacked(docs: DataFrame, like: DataFrame, new_text: str | None = None) -> DataFrame:
    """The packed `docs` with the columns of `like`.  Where the text is a new one,
    from column `new_text`, n_chars, if there is one, is its length."""
    made = {"text": F.col(new_text or "text")} | ({"n_chars": F.length(new_text)} if new_text else {})
    return docs.select(*[made[c].cast(kind).alias(c) if c in made else F.col("_row")[c].alias(c) for c, kind in like.dtypes])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out failed lines and drops documents that lose too much."""
    return _unpacked(passing_documents(_packed(docs)), docs, "clean_text")


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares most runs of five words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    found = find_contamination(_packed(docs), read_table(spark, folder, "benchmark"))
    return _unpacked(found.filter(~F.col("contaminated")), docs)


def secret_masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks credentials; every document stays."""
    return _unpacked(mask_secrets(find_secrets(_packed(docs))), docs, "text")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents of `folder` to packed sequences."""
    docs = read_table(spark, folder, "documents")
    out = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
