"""Token counts and packing: against the plain tokenizers, a brute-force packer and round trips."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from partpulse.llm import packing, tokens

TEXTS = ["", "One two, three.", "don't stop  \n\n now", "É à la carte…", "İstanbul ΟΔΟΣ, ΣΑΣ.", "BİLGİ. Bİ, \u095b.", "a\tb\r\nc 12,5 %", "x" * 3000, "ab. " * 1500, "日本語 <|endoftext|> é.", "naïve, NAÏVE", "\x1cfoo\x85bar", ".. ,", "\n", " "]


def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokenizer_equals_the_plain_one():
    plain, own = Tokenizer.from_file(word_file()), tokens.WordTokenizer(word_file())
    rng = random.Random(5)
    mixed = ["".join(rng.choice("aB'é., \n1tsΣ_-") for _ in range(30)) for _ in range(300)]
    for text in TEXTS + mixed:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_section_counts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*TEXTS, "a\n\n\nb", "é\n é\n\n \n"]:
        owner = [i for i, line in enumerate(text.encode().split(b"\n")) for _ in range(len(line) + 1)]
        want, at = {}, 0
        for token in encoding.encode_ordinary(text):
            n = len(encoding.decode_single_token_bytes(token))
            want[owner[at + (n - 1) // 2]] = want.get(owner[at + (n - 1) // 2], 0) + 1
            at += n
        got = tokens.section_tokens(text, file)
        assert {i: s[2] for i, s in enumerate(got) if s[2]} == want
        assert "".join(text[a:b] for a, b, _ in got) == text


def test_white_space_of_any_length(monkeypatch):
    tokenizer = tokens.ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for gap in (" " * 2_000_000, "\t\n" * 600_000):
        assert tokens.section_tokens(f"a{gap}b", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(6)
    texts = ["".join(rng.choice([" ", "\n", "\t", "\xa0", "\x1c", "a", "1", "!"]) * rng.randint(1, 9) for _ in range(40)) for _ in range(300)]
    plain = [tokenizer.text.encode_ordinary(t) for t in texts]
    # Runs of three characters are cut here, where the pattern alone can do it too.
    monkeypatch.setattr(tokens, "_LONG_GAP", re.compile(tokens._LONG_GAP.pattern.replace("10000", "3")))
    assert [tokenizer.encode(t) for t in texts] == plain


def test_best_fit_matches_one_at_a_time():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.choice([10, 50])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))]
        counts = {n: lengths.count(n) for n in lengths}
        used = {}
        for length, n, first, each, offset in packing.best_fit(counts, capacity):
            for i in range(n):
                used.setdefault(first + i // each, []).append((offset + i % each * length, length))
        gaps = []
        for n in sorted(lengths, reverse=True):
            fits = [g for g in gaps if g >= n]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else capacity) - n)
        assert len(used) == len(gaps)
        assert sorted(n for parts in used.values() for _, n in parts) == sorted(lengths)
        for parts in used.values():
            at = 0
            for offset, n in sorted(parts):
                assert offset == at
                at += n
            assert at <= capacity


def test_packing_round_trip(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100, None), (100, None)] + [(200 + i, "w " * rng.randint(0, 900)) for i in range(60)]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int").write.parquet(f"{tmp_path}/documents.parquet")
    got = packing.packed_documents(spark, str(tmp_path)).collect()
    plain = Tokenizer.from_file(word_file())
    want = []
    for doc_id, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for k, i in enumerate(range(0, len(ids), 2048)):
            part = ids[i : i + 2048]
            want.append((doc_id, k, i, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert len(by_sequence) <= 1 + 1.05 * sum(w[3] for w in want) / 2048

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    placed = packing.pack(docs, "doc_id", "text", word_file(), keep_ids=True)
    assert sum(len(r.ids) for r in packing.sequences(placed).collect()) == 4 * sum(w[3] for w in want)
    assert packing.pack(docs.limit(0), "doc_id", "text", word_file()).count() == 0


def test_document_tokens(spark, tmp_path):
    spark.createDataFrame([(1, "a b\nc"), (2, None), (3, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in tokens.document_tokens(spark, str(tmp_path)).collect())
    assert got == [(1, 0, 0, 4, 3), (1, 1, 4, 5, 1)]
