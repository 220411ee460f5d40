"""Names that are probably one name spelt differently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger.functions.text import strip


def _shortened(name: Column, times: int) -> Column:
    """`name` and everything that leaving out up to `times` characters makes of it."""
    found = F.array(name)
    for _ in range(times):
        found = F.array_distinct(F.flatten(F.transform(found, lambda s: F.concat(F.array(s), F.transform(
            F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(F.array().cast("array<int>")),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))))))
    return found


def misspelt_names(uses: DataFrame, most: int = 2) -> DataFrame:
    """(kind, name_a, name_b, distance, uses_a, uses_b) for all pairs of different
    names of a kind that `most` edits or fewer turn into each other, case aside.

    `uses` has a row (kind, name) per use.  Two names that are so close become
    equal when up to `most` characters are left out of each, so names meet in an
    index of shortened spellings and not in all pairs; the distance of those
    that meet is then computed."""
    names = uses.select("kind", strip("name").alias("name")).filter(F.col("name") != "").groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("uses")).checkpoint(eager=True)
    index = names.select("kind", "name", F.explode(_shortened(F.lower("name"), most)).alias("short"))
    pairs = index.withColumnRenamed("name", "name_a").join(index.withColumnRenamed("name", "name_b"), ["kind", "short"]).filter(
        "name_a < name_b").select("kind", "name_a", "name_b").distinct()
    distance = F.levenshtein(F.lower("name_a"), F.lower("name_b"), most)
    close = pairs.withColumn("distance", distance).filter("distance >= 0")

    def counted(end: str) -> DataFrame:
        return names.select("kind", F.col("name").alias(f"name_{end}"), F.col("uses").alias(f"uses_{end}"))

    return close.join(counted("a"), ["kind", "name_a"]).join(counted("b"), ["kind", "name_b"]).select(
        "kind", "name_a", "name_b", "distance", "uses_a", "uses_b")


def names_in_use(columns: dict[str, list[tuple[DataFrame, str]]]) -> DataFrame:
    """(kind, name) for every value of the given columns of each kind."""
    parts = [table.select(F.lit(kind).alias("kind"), F.col(column).alias("name"))
             for kind, places in columns.items() for table, column in places]
    return reduce(DataFrame.unionByName, parts)
