"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.sources.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the component's smallest node.

    ``links`` has two columns of one type, in either direction; null ends, loops
    and repeats are ignored.  Rounds alternate two steps until nothing changes:
    each node ties its larger neighbours to its smallest one, then its smaller
    neighbours too.  Both keep components whole and never add links, and the
    number of rounds grows with the logarithm of the longest path.  A node with
    very many neighbours is a skewed join key, which Spark splits; its
    neighbours are never gathered.
    """
    a, b = (F.col(c) for c in links.columns)
    tied = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(),
        "links",
    )
    before = None
    while before != (now := _fingerprint(tied)):
        before = now
        tied = stored(_tie_smaller(_tie_larger(tied)), "links")
    return tied


def _fingerprint(tied: DataFrame) -> tuple:
    return tuple(tied.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def _tie_larger(tied: DataFrame) -> DataFrame:
    ends = tied.union(tied.select("root", "node")).toDF("at", "other")
    lowest = ends.groupBy("at").agg(F.least("at", F.min("other")).alias("low"))
    larger = ends.where("other > at").join(lowest, "at")
    return larger.select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()


def _tie_smaller(tied: DataFrame) -> DataFrame:
    lowest = tied.groupBy("node").agg(F.min("root").alias("low"))
    smaller = tied.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return smaller.union(lowest).distinct()
