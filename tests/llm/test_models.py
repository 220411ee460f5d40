from pyspark.sql import functions as F

from voyage_ledger.llm.language import identify_languages, suffix_automaton
from voyage_ledger.llm.queries import document_languages, quality_scores
from voyage_ledger.llm.quality_model import score_quality


def test_automaton_knows_all_parts():
    text = [int(c) for c in "0110100110010110"]
    moves = suffix_automaton(text)
    parts = {tuple(text[i:j]) for i in range(len(text)) for j in range(i, len(text) + 1)}
    reached, edge = {()}, [((), 0)]
    while edge:
        edge = [(path + (c,), to) for path, state in edge for c, to in moves[state].items()]
        reached |= {path for path, _ in edge}
    assert reached == parts


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, f"{data_dir}/sf0.01").filter("held_out").join(docs, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "the sea and the ship " * 9, "en"), (2, "das Meer und das Schiff " * 9, "de"), (3, None, "en"), (4, "12 !", None),
         (5, "Ж", None), (6, "the ship", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs.drop("lang"), docs).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4, 6)] == ["en", "de", "und", "und", "en"]
    assert got[5].lang_pred in ("en", "de") and all(0 <= r.score <= 1 for r in got.values())
    unlabelled = identify_languages(docs.drop("lang"), docs.filter("false"))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}
    assert identify_languages(docs.filter("false"), docs).count() == 0


def test_quality_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held = quality_scores(spark, f"{data_dir}/sf0.01").filter("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "w " * 20000, "x")], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert [r.score for r in score_quality(docs, none).collect()] == [0.5] * 3
    one = spark.createDataFrame([(1, "good text", 1), (2, None, 0), (3, "odd", None)], none.schema)
    assert all(0 <= r.score <= 1 for r in score_quality(docs, one).collect())
