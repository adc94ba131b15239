"""Tokenise texts, and count the tokens of each section of a document."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: The public split pattern that belongs to the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space by Unicode, in runs that are too long for the split pattern: it would exhaust the stack.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class WordTokenizer(dict):
    """Exact token ids from a tokenizer that drops white space, each word encoded once.

    Such a tokenizer never joins characters across a space, so the ids of a text
    are those of its words.  The dictionary keeps the ids of the words met, as
    little-endian unsigned 32-bit numbers, and starts anew when it is full.
    """

    MAX_WORDS = 800_000

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        if self._ids("a b") != self._ids("a") + self._ids("b"):
            raise ValueError(f"{file} doesn't drop white space")

    @classmethod
    @cache
    def shared(cls, file: str) -> WordTokenizer:
        """One tokenizer for each file and Python process, kept from task to task."""
        return cls(file)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _stays_letters(self, word: str) -> bool:
        """Whether ``word`` has letters only, also when normalised: a mark may join the sign after it."""
        normalizer = self.tokenizer.normalizer
        return word.isalpha() and (word.isascii() or normalizer is None or normalizer.normalize_str(word).isalpha())

    def __missing__(self, word: str) -> bytes:
        # Letters and a full stop or comma after them are always separate tokens.
        if len(word) > 1 and word[-1] in ".," and self._stays_letters(word[:-1]):
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif word.isascii() and word.isalpha():
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()
        else:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's token ids, four bytes each."""
        if len(self) > self.MAX_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class ByteTokenizer:
    """Token ids from a rank file, and the number of bytes of each token."""

    def __init__(self, file: str):
        with open(file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.n_bytes[rank] = len(token)
        self.text = tiktoken.Encoding(os.path.basename(file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.gap = tiktoken.Encoding("white space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    @cache
    def shared(cls, file: str) -> ByteTokenizer:
        """One tokenizer for each file and Python process."""
        return cls(file)

    def encode(self, text: str) -> list[int]:
        """The text's token ids; white space of any length is allowed."""
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text):
            # The pattern leaves the last space to what follows, if anything does.
            end = gap.end() - (gap.end() < len(text))
            ids += self.text.encode_ordinary(text[at : gap.start()]) + self.gap.encode_ordinary(text[gap.start() : end])
            at = end
        return ids + self.text.encode_ordinary(text[at:])


def section_tokens(text: str, file: str) -> list[tuple[int, int, int]]:
    """(start, end, tokens) of each line of ``text``; a line includes its line break.

    The text is encoded as a whole.  The bytes of its tokens give their spans,
    which are matched with the lines: a token that crosses a boundary counts for
    the line that holds its middle byte, the earlier one of two in a byte-even
    token.  The counts therefore add up to the tokens of the text.
    """
    tokenizer = ByteTokenizer.shared(file)
    lengths = tokenizer.n_bytes[tokenizer.encode(text)]
    middles = np.cumsum(lengths) - lengths + (lengths - 1) // 2
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    ends = np.cumsum([len(line.encode()) for line in lines], dtype=np.int64)
    tokens = np.bincount(np.searchsorted(ends, middles, "right"), minlength=len(lines))
    stops = np.cumsum([len(line) for line in lines], dtype=np.int64).tolist()
    return list(zip([0, *stops], stops, tokens.tolist()))


def line_tokens(text: Column, file: str) -> Column:
    """Column of the sections of each text, as ``section_tokens`` gives them; none without a text."""
    names = ("start", "end", "n_tokens")
    section = T.StructType()
    for name in names:
        section = section.add(name, T.LongType())
    arrow = pa.list_(pa.struct([(name, pa.int64()) for name in names]))

    @F.arrow_udf(T.ArrayType(section))
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, s)) for s in section_tokens(t or "", file)] for t in texts.to_pylist()], arrow)

    return of_texts(text)


def document_tokens(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Tokens of every line of every document, one row each; none for documents without text."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", F.posexplode(line_tokens(F.col("text"), ranks_file)).alias("section", "s")).select("doc_id", "section", "s.*")
