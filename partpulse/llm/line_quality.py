"""Quality rules for documents, and lines that a host repeats over its documents.

Menus, notices and licence lines recur over many documents of a host.  Lines are
normalised and hashed, and the distinct documents of each line and host are
counted.  Lines above both limits, a number and a share of the host's documents, are
removed; a document of which too little is left is rejected, like one that fails the
rules on its own text.

Copies of a document are one document here, or every popular text would count as
boilerplate.  Two texts are copies if they differ in case, digits and white space
only, or if most of their word triples agree; copies of copies belong to the same
family.  Common lines alone make no family, unless they are most of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.llm.components import connected_components
from partpulse.sources.shared import stored

#: Fewer words than this make a document worthless.
MIN_WORDS = 50
#: A host may show a line in so many distinct documents.
MAX_DOCUMENTS = 30
#: And in this share of its distinct documents: in a large host, ordinary short lines recur too.
MAX_SHARE = 0.05
#: A document that loses more than this share of its words is depleted.
MAX_REMOVED = 0.5

#: A text is compared by so many of its word triples, those with the smallest hashes.
SKETCH_SIZE = 64
#: Texts meet where two neighbours among so many of the smallest hashes agree.
MEETING_HASHES = 16
#: Copies share this part of their sketches.  Two copies of a ten-line text that
#: each have another line replaced share about 0.76.
MIN_AGREEMENT = 0.75

_SPACE = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once even where inner lambdas use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, _GAP)).otherwise(F.array().cast("array<string>"))


def word_triples(words: Column) -> Column:
    """The hash of each window of three words.

    ``words`` is a column of the table, not an expression: each window reads it.
    """
    start = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(start, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) >= 3, hashes).otherwise(F.array().cast("array<bigint>"))


def repeated_words(triples: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more."""
    ranked = F.array_sort(F.transform(triples, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    covered = _let(ranked, lambda r: F.size(F.array_distinct(F.flatten(F.transform(_with_equal_neighbour(r), _three_words)))))
    return F.when(F.size(F.array_distinct(triples)) < F.size(triples), covered).otherwise(0)


def _with_equal_neighbour(ranked: Column) -> Column:
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    return F.filter(ranked, lambda x, k: same(x, F.get(ranked, k + 1)) | same(x, F.get(ranked, k - 1)))


def _three_words(window: Column) -> Column:
    return F.array(window["i"], window["i"] + 1, window["i"] + 2)


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and the amount of white space."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(_SPACE)), r"[\x20\x09-\x0D0-9]+", " ")))


def document_facts(docs: DataFrame, id_column: str, host_column: str, text_column: str) -> DataFrame:
    """One row (id, digest, host, the counts of the rules, ``sketch``, ``lines``) per row of ``docs``.

    ``digest`` is a hash of host and text.  ``sketch`` has the smallest hashes of the
    word triples, in order.  ``lines`` has the hash and the number of words of each
    line with a word.
    """
    base = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(host_column, text_column).alias("digest"),
        F.col(host_column).alias("host"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(_SPACE))) > 0)
    parts = base.withColumns({"words": split_words(F.col("text")), "full_lines": lines})
    return parts.withColumn("triples", word_triples(F.col("words"))).select(
        "id",
        "digest",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("triples")).cast("long").alias("n_repeat_words"),
        F.slice(F.sort_array(F.array_distinct("triples")), 1, SKETCH_SIZE).alias("sketch"),
        F.transform("full_lines", lambda line: F.struct(line_hash(line).alias("hash"), F.size(split_words(line)).alias("words"))).alias("lines"),
    )


def near_copies(facts: DataFrame) -> DataFrame:
    """(text, family) of the texts in ``facts`` that have near copies.

    Each meeting point links its texts to one of them, a different one at each point,
    if their sketches agree.  So a group of copies costs a few links for each text.
    """
    hashes = F.slice("sketch", 1, MEETING_HASHES)
    points = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    met = facts.select("text", F.explode(F.array_distinct(points)).alias("point"))
    nearest = F.min(F.col("text").bitwiseXOR(F.col("point"))).bitwiseXOR(F.col("point"))
    hubs = met.groupBy("point").agg(nearest.alias("hub"), F.min("text").alias("low"), F.max("text").alias("high"))
    hubs = stored(hubs.where("low != high").select("point", "hub"), "hubs")
    links = stored(met.join(hubs, "point").where("text != hub").select("text", "hub").distinct(), "hub-links")
    ends = links.select("text").union(links.select("hub")).distinct()
    sketches = stored(facts.select("text", "sketch").join(ends, "text", "left_semi").dropDuplicates(["text"]), "sketches")
    both = links.join(sketches, "text").join(sketches.toDF("hub", "hub_sketch"), "hub")
    agree = F.size(F.array_intersect("sketch", "hub_sketch")) >= MIN_AGREEMENT * F.greatest(F.size("sketch"), F.size("hub_sketch"))
    return connected_components(both.where(agree).select("text", "hub")).toDF("text", "family")


def frequent_lines(facts: DataFrame, max_documents: int) -> DataFrame:
    """(row, hash, words) of the lines that their host shows in too many documents.

    These are more than ``max_documents`` and more than ``MAX_SHARE`` of the host's.
    """
    text = F.xxhash64(F.transform("lines", lambda line: line["hash"])).alias("text")
    facts = facts.select("row", F.coalesce("host", F.lit("")).alias("host"), text, "sketch", "lines")
    lines = facts.select("row", "host", "text", F.explode("lines").alias("line")).select("row", "host", "text", "line.*")
    # Families are never more than texts, so only lines of many texts are counted again.
    often = lines.groupBy("host", "hash").agg(F.countDistinct("text").alias("texts")).where(F.col("texts") > max_documents)
    lines = stored(lines.join(often.drop("texts"), ["host", "hash"]), "frequent-lines")
    copies = near_copies(facts)

    def documents(shown: DataFrame, *keys: str) -> DataFrame:
        families = shown.select(*keys, "text").distinct().join(copies, "text", "left")
        return families.groupBy(*keys).agg(F.countDistinct(F.coalesce("family", "text")).alias("documents"))

    hosts = documents(facts, "host").withColumnRenamed("documents", "of_host")
    common = documents(lines, "host", "hash").where(F.col("documents") > max_documents).join(hosts, "host")
    common = common.where(F.col("documents") > MAX_SHARE * F.col("of_host")).select("host", "hash")
    return lines.join(common, ["host", "hash"]).select("row", "hash", "words")


def judge(docs: DataFrame, id_column: str, host_column: str, text_column: str, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The facts of each row with ``base_failed``, ``kept`` and ``removed_lines`` (hashes, or null).

    Documents without a host form a host of their own.  Every row is judged on its
    own text, also where ids are missing or repeated.
    """
    facts = document_facts(docs, id_column, host_column, text_column).withColumn("row", F.monotonically_increasing_id())
    facts = stored(facts, "line-facts")
    removed = frequent_lines(facts, max_documents).groupBy("row").agg(F.collect_set("hash").alias("removed_lines"), F.sum("words").alias("removed_words"))
    joined = facts.drop("lines", "host", "sketch").join(removed, "row", "left").drop("row").withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    depleted = F.col("removed_words") > MAX_REMOVED * F.col("n_words")
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted).withColumnRenamed("id", id_column)


def keep_good_documents(docs: DataFrame, id_column: str, host_column: str, text_column: str, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``docs`` without the rejected documents and, in the others, without the lines above the limits."""
    verdicts = judge(docs, id_column, host_column, text_column, max_documents)
    kept = verdicts.where("kept").select(F.col(id_column).alias("id"), "digest", "removed_lines").dropDuplicates(["id", "digest"])
    kept = kept.select(F.struct("*").alias("_kept"))
    same = F.col(id_column).eqNullSafe(F.col("_kept.id")) & (F.xxhash64(host_column, text_column) == F.col("_kept.digest"))
    removed = F.col("_kept.removed_lines")
    stays = lambda line: ~F.array_contains(removed, line_hash(line))
    text = F.when(removed.isNull(), F.col(text_column)).otherwise(F.array_join(F.filter(F.split(text_column, "\n"), stays), "\n"))
    return docs.join(kept, same).withColumn(text_column, text).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of every document; its ``source`` is the host."""
    verdicts = judge(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "source", "text")
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
