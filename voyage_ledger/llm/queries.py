"""The corpus operators over the tables of a landing folder.

Each function takes a session and the folder, applies one operator to a whole
table and returns a compact row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage_ledger.llm.decontaminate import find_contamination
from voyage_ledger.llm.html_extract import main_texts
from voyage_ledger.llm.language import identify_languages
from voyage_ledger.llm.language_model import text_probabilities
from voyage_ledger.llm.line_rules import clean_lines
from voyage_ledger.llm.near_dedup import near_duplicate_groups
from voyage_ledger.llm.packing import pack_documents
from voyage_ledger.llm.personal_data import KINDS, find_personal_data
from voyage_ledger.llm.quality_model import score_quality
from voyage_ledger.llm.ranked_search import search
from voyage_ledger.llm.secret_scan import find_secrets
from voyage_ledger.llm.sharding import balanced_shards
from voyage_ledger.llm.whitening import fit_whitening, whiten


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's content; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _listed(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _count(spans: str, kind: str) -> Column:
    return F.size(_of_kind(F.col(spans), kind)).cast("long").alias(f"n_{kind}")


def _fold(parts: int) -> Column:
    """A fold number that depends on the document's id alone."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; one fold in five is held out of learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").filter(_fold(5) != 0)
    scored = score_quality(docs, docs.join(labels.dropDuplicates(["doc_id"]), "doc_id"))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in three is held out of learning."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), docs.filter(_fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 40 with equal counts, and its place there."""
    return balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and positions by kind."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *[_count("secrets", k) for k in ("assign", "access", "hex")],
                        F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the sequences."""
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and positions by kind."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    by_kind = F.concat(*[F.array_sort(_of_kind(F.concat("sure_spans", "more_spans"), kind)) for kind in KINDS])
    return found.select("doc_id", *[_count("sure_spans", k) for k in KINDS],
                        F.sha2(_listed(F.col("sure_spans")), 256).alias("base_sha256"), _listed(by_kind).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is taken from benchmark texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "longest_match")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the line rules."""
    return clean_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by shingles of two words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", "kept")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark text best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document; one fold in ten is held out of learning."""
    scored = text_probabilities(read_table(spark, folder, "documents"), _fold(10) != 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the eight main directions."""
    table = read_table(spark, folder, "embeddings")
    fitted = fit_whitening(table)
    white = whiten(table, fitted)
    shares = [] if fitted is None else (fitted.variances / fitted.total).tolist()
    n, error = (0, None) if fitted is None else (fitted.n, fitted.identity_error)
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*[F.lit(x) for x in shares]).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
