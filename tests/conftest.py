import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from voyage_ledger.session import configure
from voyage_ledger.sources.tables import RAW_SCHEMAS, RawTables


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="voyage-ledger-test-ckpt-")
    builder = configure(
        SparkSession.builder.master("local[4]")
        .appName("voyage-ledger-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def raw_frame(spark, name, rows):
    """A raw table from dicts; absent columns are NULL."""
    schema = RAW_SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def raw_tables(spark, **tables):
    """RawTables holding the given rows; tables not given are empty."""
    frames = {name: raw_frame(spark, name, tables.get(name, [])) for name in RAW_SCHEMAS}
    return RawTables(spark, None, overrides=frames)


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
