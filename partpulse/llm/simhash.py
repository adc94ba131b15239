"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has one bit for the majority of each bit over the hashes of a
text's word shingles, so similar texts get fingerprints that differ in few bits.
Fingerprints at most ``max_distance`` bits apart meet in the middle: each emits
every value within half that distance of itself, and two fingerprints share such
a value exactly when they are close enough.

Distinct fingerprints alone are compared, so a group of copies costs one row,
whatever its size.  At most 65 distinct fingerprints lie within one bit of a
value, so no meeting point is crowded either.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.llm.components import connected_components
from partpulse.sources.shared import stored

#: Shingles whose bits are counted at once; bounds the memory for very long texts.
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text as a signed number; 0 for one without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(words_per_shingle, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """Column of the texts' fingerprints; words are lower-cased in the Latin alphabet only."""

    @F.arrow_udf(T.LongType())
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, words_per_shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of_texts(text)


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, hub) links that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct fingerprints in its one column.  Around each shared
    value, one fingerprint within the smaller half of the distance is the hub
    and the others link to it: fewer links than pairs, and the same components.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    masks = [sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    value = F.col(prints.columns[0])
    around = prints.select(value.alias("fp"), F.explode(signed).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("meeting")
    )
    is_near = F.bit_count(F.col("fp").bitwiseXOR(F.col("meeting"))) <= near
    hub = F.expr("min(if(is_near, fp, null)) over (partition by meeting)")
    met = around.withColumn("is_near", is_near).withColumn("hub", hub).where("fp != hub")
    return met.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= max_distance).select("fp", "hub").distinct()


def _groups(docs: DataFrame, id_column: str, text_column: str, words_per_shingle: int, max_distance: int) -> DataFrame:
    """(id, digest, fp, group, component_id) of every row.

    ``digest`` is a hash of the text, and ``group`` a fingerprint that all rows of a
    group share: unlike ids, it never names two groups.
    """
    text = F.col(text_column)
    prints = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"), fingerprints(text, words_per_shingle).alias("fp"))
    prints = stored(prints, "fingerprints")
    firsts = stored(prints.groupBy("fp").agg(F.min("id").alias("first")), "fingerprints")
    roots = connected_components(close_pairs(firsts.select("fp"), max_distance)).toDF("fp", "root")
    rooted = firsts.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("group"))
    ids = rooted.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(ids, "group").drop("first"), "fp")


def near_duplicates(docs: DataFrame, id_column: str, text_column: str, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id among all documents that can be reached
    over close fingerprints, the document itself included.  Null, empty and blank
    texts share the fingerprint 0.  A null id never names a group unless the whole
    group lacks ids.
    """
    found = _groups(docs, id_column, text_column, words_per_shingle, max_distance)
    return found.select(F.col("id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str, text_column: str, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id.

    Rows without an id come last.  Different texts may share an id; each is judged
    as a document of its own.  Of rows that agree in id and text, one stays.
    """
    found = _groups(docs, id_column, text_column, words_per_shingle, max_distance)
    rows = found.groupBy("group", "id", "digest").count()
    firsts = rows.groupBy("group").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "digest")).alias("first"))
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest"))
    marks = rows.join(firsts, "group").withColumn("stays", stays).where("not stays or count > 1")
    marks = stored(marks.select("id", "digest", "stays"), "copies").select(F.struct("*").alias("_mark"))
    marked = docs.join(marks, F.col(id_column).eqNullSafe(F.col("_mark.id")) & (F.xxhash64(text_column) == F.col("_mark.digest")), "left")
    one_of_each = marked.where("_mark.stays").dropDuplicates(["_mark"])
    return marked.where("_mark is null").union(one_of_each).select(*docs.columns)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
