"""Shuffle a corpus into shards of equal size, in two passes.

The first pass scatters documents over buckets that fit in memory, by a seeded
hash.  The second pass shuffles each bucket (Fisher-Yates) and writes it.  The
buckets one after the other are a random order of the whole corpus, which is cut
into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.sources.shared import new_folder

#: Text bytes in a bucket; a task holds one bucket at a time, some copies of it included.
BUCKET_BYTES = 8 << 20


def write_shards(docs: DataFrame, id_column: str, text_column: str, shards: int, path: str, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to ``path`` with the columns ``shard`` and ``slot``, and return the table written.

    Slots number a shard's rows from 0.  The hash covers id and text, so rows
    with a missing or repeated id spread too; only rows that agree in both share
    a bucket.  A bucket is at least one document, however long.  Columns of
    ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 16
    n_rows, n_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    n_buckets = 1 + n_bytes // bucket_bytes
    bucket = F.pmod(F.xxhash64(F.lit(seed), id_column, text_column), F.lit(n_buckets))

    rows = docs.select(bucket.alias("bucket"), F.struct("*").alias("row"))
    buckets = rows.groupBy("bucket").agg(F.collect_list("row").alias("rows"))
    sizes = docs.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    rows_before = F.coalesce(F.expr("sum(n) over (order by bucket rows between unbounded preceding and 1 preceding)"), F.lit(0))
    shuffled = buckets.join(sizes.select("bucket", rows_before.alias("before")), "bucket").select("before", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))

    # Shard s takes the places from s * n_rows div shards on.
    shard = F.expr(f"cast(((before + at + 1) * {shards} - 1) div {max(n_rows, 1)} as int)")
    slot = F.expr(f"before + at - shard * {n_rows}L div {shards}")
    placed = shuffled.withColumn("shard", shard).select("row.*", "shard", slot.alias("slot"))

    # By default, an aggregation keeps 128 lists in memory before it sorts by key, which needs only one.
    limit = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    before = docs.sparkSession.conf.get(limit)
    docs.sparkSession.conf.set(limit, "1")
    try:
        placed.write.parquet(path)
    finally:
        docs.sparkSession.conf.set(limit, before)
    return docs.sparkSession.read.parquet(path)


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    written = write_shards(docs, "doc_id", "text", shards, new_folder(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
