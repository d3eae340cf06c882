"""Connected components of a graph held as a table of edges.

Two steps alternate until nothing changes. In the first, every node links its
larger neighbours to the least node it knows; in the second, its smaller ones.
Both keep the components as they are, shorten every path by about half, and end
with each node linked to the least node of its component, so the number of rounds
grows with the logarithm of the longest path. A step is one ``min`` per node and
one join, so nodes with very many neighbours are aggregated before they are
shuffled and split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored


def _relinked(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to its least one."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    low = F.least("a", "low")
    joined = links.join(least, F.col("a") == F.col("node"))
    if larger:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), low.alias("b")).distinct()
    own = least.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), low.alias("b")).unionByName(own).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one
    orderable type); a component is named by its least node. Edges with a null
    end are left out, and a node linked only to itself is its own component."""
    a, b = edges.columns
    both = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    both = stored(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, before = both.where("a > b"), None
    while True:
        links = stored(_relinked(_relinked(links, larger=True), larger=False))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = both.select(F.col("b").alias("node")).union(both.select("a")).distinct()
    return roots.join(links, F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("b", "node").alias("component"))
