"""Archives: round trips, revisits, and damaged files."""

from __future__ import annotations

import hashlib
import os

import pytest

from partpulse.llm import warc

LONG = "<p>é some page text</p>" * 60


def test_round_trip(spark, tmp_path):
    pages = [(i, f"http://h.org/{i}", f"<html><title>{i}</title>" + "<p>text</p>" * i) for i in range(120)]
    pages += [(200, "u", LONG), (201, None, LONG), (202, "a\r\nb", LONG), (203, "u", None), (204, "u", ""), (205, "u", "short"), (206, "u", "short"), (207, "u", "a\r\n\r\nb\r\n\r\n")]
    spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, digest string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert set(got) == {p[0] for p in pages}
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 202) if page_id in (200, 201) else ("response", None))

    df = spark.read.parquet(f"{tmp_path}/pages.parquet")
    assert warc.write_archives(df, "page_id", "url", "html", f"{tmp_path}/out") == len(pages)
    back = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/out").collect()}
    assert back["202"].payload.decode() == LONG and back["202"].target_uri == "a%0D%0Ab" and back["200"].payload == b""
    assert back["207"].payload == b"a\r\n\r\nb\r\n\r\n" and not any(r.problem for r in back.values())


def test_damaged_archives(spark, tmp_path):
    page = warc._record("1", "u", b"abc", hashlib.sha1(b"abc").hexdigest(), None, "2000-01-01T00:00:00Z")
    frame = warc.zstandard.ZstdCompressor().compress
    made = {"good": frame(page) * 2, "digest": frame(page.replace(b"abc", b"abd")), "length": frame(page.replace(b"abc", b"abcd")), "cut": frame(page) + frame(page)[:-5], "noise": b"no archive", "empty": b""}
    for name, content in made.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    found = {}
    for r in warc.read_archives(spark, str(tmp_path)).collect():
        found.setdefault(os.path.basename(r.archive).split(".")[0], []).append(r.problem)
    assert found["good"] == [None, None] and found["digest"] == ["wrong payload digest"] and found["length"] == ["wrong record length"]
    assert found["cut"][0] is None and "within a frame" in found["cut"][1] and found["noise"][0] and "empty" not in found


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_few_pages(spark, tmp_path, rows):
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    df = spark.read.parquet(f"{tmp_path}/pages.parquet")
    assert warc.write_archives(df, "page_id", "url", "html", f"{tmp_path}/out") == len(rows)
    if not rows:
        assert warc.archived_pages(spark, str(tmp_path)).count() == 0
