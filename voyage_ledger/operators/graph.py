"""Connected components of an undirected graph held as an edge DataFrame.

Components are found by alternating two contractions (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014): every node links its
larger neighbours to the smallest node it sees, then its smaller neighbours
and itself.  Each pass is a grouped minimum and a join keyed by node, the
number of passes grows with the logarithm of the longest chain, and the loop
ends only when every link leads to a node that has no smaller one.  Lineage is
cut after every pass with a checkpoint to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage_ledger.session import ensure_checkpoint_dir, free_unused


def _link_larger(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.select("hi", "lo").unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    return (edges.join(least, edges["lo"] == least["node"])
            .select("hi", F.least("node", "least").alias("lo")))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    moved = edges.join(least, edges["hi"] == least["node"]).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.filter("hi <> lo").unionByName(
        least.select(F.col("node").alias("hi"), F.col("least").alias("lo"))).distinct()


def _led_once(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour only."""
    return edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty()


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of `edges`; component is the smallest
    node reachable from it.  Edges with a NULL end are ignored."""
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    ends = edges.filter(a.isNotNull() & b.isNotNull())
    alone = ends.filter(a == b).select(a.alias("node")).distinct()
    links = ends.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    links = links.checkpoint(eager=True)
    while not links.join(links.select(F.col("hi").alias("lo")), "lo", "left_semi").isEmpty() or not _led_once(links):
        links = _link_smaller(_link_larger(links)).checkpoint(eager=True)
        free_unused(edges.sparkSession)
    roots = links.select(F.col("lo").alias("node")).unionByName(
        alone.join(links, alone["node"] == links["hi"], "left_anti")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component, component_size) for every node of `edges`."""
    labels = component_labels(edges, src, dst)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
