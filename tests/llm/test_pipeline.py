import pytest

import corpus_pipeline
from voyage_ledger.llm.queries import read_table


def test_stages_keep_columns_and_work_on_each_other(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.dtypes == docs.dtypes
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


@pytest.mark.parametrize("rows", [0, 3])
def test_stages_keep_clashing_columns_and_odd_rows(spark, data_dir, rows):
    """Columns with the names that operators add, NULLs and repeated rows."""
    text = " ".join(f"word{i}" for i in range(80))
    made_up = [(1, text, 777, "yes", "s", "k"), (1, text, 777, "yes", "s", "k"), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(made_up[:rows], "doc_id long, text string, n_words int, kept string, secrets string, _key string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001").checkpoint()
        assert {tuple(r) for r in docs.collect()} == set(made_up[:1] if rows else []), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == (1 if rows else 0)
