"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partpulse.sources.shared import stored


def with_rank(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 1, in ``order``, as the bigint column ``name``.

    A window over the group would sort a large one in a single task.  So all rows are
    range-partitioned by group and order first: each task ranks its slice of a group, and
    the sizes of the earlier slices are added.  ``order`` must leave no ties.
    """
    sliced = stored(rows.repartitionByRange(*group, *order).withColumn("_slice", F.spark_partition_id()), "ranked")
    part = [*group, "_slice"]
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(*part).agg(F.count("*").alias("_size"))
    starts = sizes.select(*part, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    placed = sliced.withColumn("_place", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    return placed.join(starts, part).select(*rows.columns, (F.col("_start") + F.col("_place")).alias(name))
