"""Label the language of texts, span by span.

Each word gets a score for every language, from the sequences of letters in it.  A word
is only compared with the languages that use its script.  The best path through a text
(Viterbi) pays a penalty for each change of language, so that a quotation gets a span
of its own and a single odd word does not.

The scores are log frequencies of letter sequences, counted in labelled texts.  They are
kept in a table of fixed size for each language, which every task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled texts that are counted for a language; of more, about so many are sampled.
MAX_LABELLED = 4_000
#: A change of language costs this much log likelihood.
SWITCH_PENALTY = 20.0
#: A language uses a script if at least this share of its letters is from it.
MIN_SCRIPT_SHARE = 0.01
#: The label of texts that no language can be told for.
UNDETERMINED = "und"

#: Unicode ranges of the scripts.  Letters outside of them are one more script.
SCRIPTS = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0x08A0, 0x08FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFE)],
    "Devanagari": [(0x0900, 0x097F), (0xA8E0, 0xA8FF)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

#: Letter sequences are hashed to so many places.
_PLACES = 1 << 16
#: Frequency of a sequence that a language never showed.
_UNSEEN = 1e-6
#: Score of a word for a language that doesn't use its script.
_WRONG_SCRIPT = -100.0
#: Letters, and numbers of a score table, that are looked at together; bounds the memory.
_BLOCK = 1 << 20


@cache
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: the lower-case letter or 0, and the number of its script."""
    letters = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else i * c.isalpha() for i, c in enumerate(map(chr, range(0x110000)))], np.uint32)
    scripts = np.full(0x110000, len(SCRIPTS), np.uint8)
    for number, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            scripts[first : last + 1] = number
    return letters, scripts


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letters of the texts, with 0 for other characters, and the place where each text starts.

    Two 0 stand before the first text, and one behind each text.
    """
    letters, _ = _alphabet()
    joined = letters[np.frombuffer("\n".join(["\n", *texts, ""]).encode("utf-32-le"), np.uint32)]
    return joined, np.cumsum([2, *(len(t) + 1 for t in texts)])


def sequence_places(letters: np.ndarray) -> np.ndarray:
    """Hashed place of the three characters that end at each position, from the third on.

    The gap on either side of a word is one of its characters; what lies before it isn't.
    """
    first, second, third = letters[:-2], letters[1:-1], letters[2:]
    mixed = np.where(second > 0, first, 0) * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77) + third * np.uint32(0xC2B2AE3D)
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Log frequencies of letter sequences, and the scripts of each language."""

    languages: list[str]
    scores: np.ndarray
    by_script: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        """From the counts of the places, then the scripts, for each language."""
        languages = sorted(counts)
        table = np.array([counts[name] for name in languages], np.float64).reshape(len(languages), _PLACES + len(SCRIPTS) + 1).T
        share = lambda part: part / np.maximum(part.sum(axis=0), 1)
        scores = np.log(share(table[:_PLACES]) + _UNSEEN).astype(np.float32)
        uses = share(table[_PLACES:]) >= MIN_SCRIPT_SHARE
        return cls(languages, scores, np.where(uses, 0, np.where(uses.any(axis=1, keepdims=True), _WRONG_SCRIPT, np.nan)).astype(np.float32))

    def word_scores(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, scripts: np.ndarray) -> np.ndarray:
        """Score of each word for each language; 0 for words in a script that no language uses."""
        scores = np.empty((len(starts), len(self.languages)), np.float32)
        # Blocks end between words, near a multiple of the block's length.
        step = 1 + _BLOCK // len(self.languages)
        cuts = np.unique([*np.searchsorted(starts, np.arange(0, len(letters), step)), len(starts)]).tolist()
        for a, b in zip(cuts, cuts[1:]):
            before = starts[a] - 2
            of_place = self.scores[sequence_places(letters[before : ends[b - 1] + 1])]
            # A word's sequences end at each of its letters and at the gap behind it.
            bounds = np.stack([starts[a:b], ends[a:b] + 1], axis=1).ravel() - starts[a]
            scores[a:b] = np.add.reduceat(np.append(of_place, of_place[:1], axis=0), bounds, axis=0)[::2]
        scores += self.by_script[scripts]
        return np.nan_to_num(scores, copy=False, nan=0.0)

    def spans(self, texts: list[str]) -> list[list[dict]]:
        """The spans of each text in order; see ``language_spans``."""
        letters, begins = letters_of(texts)
        is_letter = letters > 0
        edges = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        if not len(starts) or not self.languages:
            return [[] for _ in texts]
        scores = self.word_scores(letters, starts, ends, _alphabet()[1][letters[starts]])
        first_word = np.searchsorted(starts, begins)
        labels = best_path(scores, first_word)
        new = np.concatenate([[True], labels[1:] != labels[:-1]])
        new[first_word[:-1][first_word[:-1] < len(new)]] = True
        heads = np.flatnonzero(new)
        text_of = np.searchsorted(begins, starts[heads], "right") - 1
        found: list[list[dict]] = [[] for _ in texts]
        values = zip(
            text_of.tolist(),
            (starts[heads] - begins[text_of]).tolist(),
            (ends[np.append(heads[1:], len(labels)) - 1] - begins[text_of]).tolist(),
            labels[heads].tolist(),
            np.add.reduceat(ends - starts, heads).tolist(),
        )
        for text, start, end, label, n_letters in values:
            found[text].append({"start": start, "end": end, "language": self.languages[label], "letters": n_letters})
        return found


def best_path(scores: np.ndarray, first_word: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The label of each word on its text's best path.

    Text ``i`` has the words from ``first_word[i]`` to ``first_word[i + 1]``.  All texts
    advance by one word at a time, the longest first.
    """
    lengths = np.diff(first_word)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first_word[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left").tolist()
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    came_from = np.zeros(len(scores), np.int32)
    stays = np.empty(scores.shape, bool)
    rows = np.arange(len(lengths))
    for t, n in enumerate(active):
        at, now = begin[:n] + t, best[:n]
        top = now.argmax(axis=1)
        now -= now[rows[:n], top][:, None]
        came_from[at] = top
        stays[at] = now >= -penalty
        best[:n] = np.maximum(now, -penalty) + scores[at]
    labels = np.empty(len(scores), np.int32)
    state = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        labels[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], came_from[at])
    return labels


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (language, place, n) from batches (language, text)."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            letters, _ = letters_of([text])
            table = counts.setdefault(language, np.zeros(_PLACES + len(SCRIPTS) + 1, np.int64))
            table[:_PLACES] += np.bincount(sequence_places(letters)[(letters[2:] > 0) | (letters[1:-1] > 0)], minlength=_PLACES)
            table[_PLACES:] += np.bincount(_alphabet()[1][letters[letters > 0]], minlength=len(SCRIPTS) + 1)
    for language, table in counts.items():
        places = np.flatnonzero(table)
        yield pa.record_batch({"language": pa.array([language] * len(places), pa.string()), "place": places, "n": table[places]})


def learn_languages(labelled: DataFrame, language_column: str, text_column: str, max_labelled: int = MAX_LABELLED) -> LanguageModel:
    """A model of the languages in ``labelled``; rows without a language or text teach nothing.

    Of a language with more than ``max_labelled`` texts, a sample of about that many is
    counted, so the counts that reach the driver are bounded for each language.
    """
    texts = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    n_texts = dict(texts.groupBy("language").count().collect())
    if not n_texts:
        return LanguageModel.from_counts({})
    shares = F.create_map(*[F.lit(x) for name, n in n_texts.items() for x in (name, min(1.0, max_labelled / n))])
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(shares, F.col("language")) * (1 << 20))
    counted = sample.mapInArrow(_count_sequences, "language string, place long, n long").groupBy("language", "place").agg(F.sum("n").alias("n"))
    rows = counted.toArrow().to_pandas()
    counts = {}
    for language, part in rows.groupby("language"):
        counts[language] = np.bincount(part["place"], weights=part["n"], minlength=_PLACES + len(SCRIPTS) + 1)
    return LanguageModel.from_counts(counts)


SPAN_TYPE = T.ArrayType(
    T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType()).add("language", T.StringType()).add("letters", T.IntegerType())
)
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("language", pa.string()), ("letters", pa.int32())]))


def language_spans(text: Column, model: LanguageModel) -> Column:
    """Column of each text's spans: ``start``, ``end``, ``language`` and number of ``letters``.

    A span goes from the first letter of its first word to the end of its last word, in
    characters.  A text that is null or has no letter has none.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(SPAN_TYPE)
    def of_texts(texts: pa.Array) -> pa.Array:
        found, block, size = [], [], 0
        for text in texts.to_pylist():
            block.append(text or "")
            size += len(block[-1])
            if size > 4 * _BLOCK:
                found += shared.value.spans(block)
                block, size = [], 0
        return pa.array(found + shared.value.spans(block), _ARROW_SPANS)

    return of_texts(text)


def main_language(spans: Column) -> Column:
    """(share, language): the language with the most letters, and its share of all letters."""
    names = F.array_distinct(F.transform(spans, lambda s: s["language"]))
    letters = lambda those: F.aggregate(those, F.lit(0), lambda total, s: total + s["letters"])
    shares = F.transform(names, lambda n: F.struct((letters(F.filter(spans, lambda s: s["language"] == n)) / letters(spans)).alias("share"), n.alias("language")))
    return F.array_max(shares)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()), "lang", "text")
    spans = docs.select("doc_id", held_out.alias("held_out"), language_spans(F.col("text"), model).alias("spans"))
    main = spans.select("doc_id", "held_out", "spans", main_language(F.col("spans")).alias("main"))
    return main.select(
        "doc_id",
        "held_out",
        F.coalesce("main.language", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce("main.share", F.lit(0.0)).alias("score"),
        "spans",
    )
