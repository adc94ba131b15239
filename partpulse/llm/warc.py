"""Write web pages to Zstandard-compressed WARC archives, and read such archives.

An archive holds one compressed frame per record.  A skippable frame at its start
carries the dictionary that all its records need.  The reader takes the
dictionary from there, decodes one frame at a time, and checks each record's
headers, lengths and digest, so it needs memory for one record only.

Archives are read and written by their URI, in any file system that Arrow knows.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.sources.shared import new_folder, stored

#: Starts the skippable frame with the dictionary; its length follows in four bytes.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_CHUNK = 1 << 16
#: An archive is closed when it has so many compressed bytes.
ARCHIVE_BYTES = 64 << 20
#: The dictionary is trained on so many payloads, so many characters of each.
SAMPLE_PAGES, SAMPLE_CHARS = 400, 8192
#: Only payloads of at least so many bytes are stored once for all their records.
REVISIT_BYTES = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)
_ARROW_RECORD = pa.schema(
    [(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for name, kind in re.findall(r"(\w+) (\w+)", RECORD_SCHEMA)]
)


def _file(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    """The fields of one record; ``problem`` says what is wrong with it, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    block, end = rest[:-4], rest[-4:]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    revisit = headers.get("warc-type") == "revisit"
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if re.fullmatch("[A-Z2-7]{32}", digest) else None
    problem = None
    if not version.startswith("WARC/1.") or not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= headers.keys():
        problem = "bad header"
    elif headers["content-length"] != str(len(block)) or end != b"\r\n\r\n":
        problem = "wrong record length"
    elif not revisit and (length and int(length[1]) != len(payload)):
        problem = "wrong payload length"
    elif not revisit and digest and hashlib.sha1(payload).hexdigest() != digest:
        problem = "wrong payload digest"
    page = lambda name: headers[name].removeprefix("<").removesuffix(">").removeprefix("urn:page:") if name in headers else None
    return {
        "record_id": page("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": page("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": int(length[1]) if length else len(payload),
        "payload": payload,
        "problem": problem,
    }


def _frames(source) -> Iterator[bytes]:
    """The decoded frames of an archive after its dictionary."""
    rest, decoder = source.read(8), zstandard.ZstdDecompressor()
    if rest[:4] == DICTIONARY_MAGIC:
        dictionary = source.read(int.from_bytes(rest[4:], "little"))
        if dictionary[:4] == _FRAME_MAGIC:
            dictionary = decoder.decompress(dictionary)
        rest, decoder = b"", zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    while rest := rest or source.read(_CHUNK):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise EOFError("the archive ends within a frame")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else source.read(_CHUNK)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the ``.warc.zst`` archives in ``path``, with the columns of ``RECORD_SCHEMA``.

    A record that fails a check is returned with its ``problem``.  After a frame
    that can't be decoded, the rest of that archive is unreadable: one row
    without a record id says so.  Without ``payloads`` that column is null.
    """

    def records(archive: str) -> Iterator[dict]:
        system, file = _file(archive)
        try:
            with system.open_input_stream(file, compression=None) as source:
                for frame in _frames(source):
                    yield _parsed(frame) | {"archive": archive} | ({} if payloads else {"payload": None})
        except (zstandard.ZstdError, EOFError) as error:
            yield {"archive": archive, "problem": str(error)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["path"].to_pylist():
                rows, held = [], 0
                for row in records(archive):
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 500
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return files.select("path").mapInArrow(read, RECORD_SCHEMA)


def train_dictionary(payloads: DataFrame) -> bytes:
    """A compression dictionary from a sample of the payloads; empty where they are too few."""
    text = F.col(payloads.columns[0])
    sample = payloads.where(F.length(text) > 0).select(F.substring(text, 1, SAMPLE_CHARS)).limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(1 << 15, [r[0].encode() for r in sample]).as_bytes() if len(sample) > 20 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, id_column: str, url_column: str, payload_column: str, path: str, date: str = "2000-01-01T00:00:00Z") -> int:
    """Write one record per row of ``pages`` to archives in ``path``; returns how many.

    Of the records with equal payloads of at least ``REVISIT_BYTES``, the one with
    the largest id keeps the payload and the others refer to it.  A null payload
    is an empty one, a null URL is left out, and a null id is written as ``None``.
    An archive appears under its name only when it is complete, so a task that is
    run again replaces its archives.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(payload_column, F.lit("")).alias("payload"))
    digest, large = F.sha1("payload").alias("digest"), F.octet_length("payload") >= REVISIT_BYTES
    repeated = rows.where(large).select("id", digest).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
    # Stored first, so that its size decides whether payloads must be shuffled for the join.
    repeated = stored(repeated.where("n > 1 and original is not null").drop("n"), "repeated-payloads")
    other = F.when(F.col("id").isNull() | (F.col("id") != F.col("original")), F.col("original")).cast("string")
    records = rows.select("*", digest).join(repeated, "digest", "left").select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", other.alias("refers_to"))
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages.select(payload_column)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _file(path)
        system.create_dir(folder, recursive=True)
        known, task = dictionary.value, TaskContext.get()
        shared = zstandard.ZstdCompressionDict(known) if known else None
        encoder = zstandard.ZstdCompressor(level=3, dict_data=shared)
        all_rows = (row for batch in batches for row in batch.to_pylist())
        row, n = next(all_rows, None), 0
        while row:
            name = f"{folder}/pages-{task.partitionId():05}-{n:03}.warc.zst"
            n_records, n_bytes, partial = 0, 0, f"{name}.{task.taskAttemptId()}"
            with system.open_output_stream(partial, compression=None) as out:
                if known:
                    out.write(DICTIONARY_MAGIC + len(known).to_bytes(4, "little") + known)
                while row and n_bytes < ARCHIVE_BYTES:
                    frame = encoder.compress(_record(str(row["id"]), row["url"], row["payload"].encode(), row["digest"], row["refers_to"], date))
                    out.write(frame)
                    n_records, n_bytes, row = n_records + 1, n_bytes + len(frame), next(all_rows, None)
            system.move(partial, name)
            yield pa.RecordBatch.from_pydict({"records": [n_records]})
            n += 1

    return records.mapInArrow(write, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives say of every page after it was written and read back."""
    path = new_folder(spark, "archives")
    if not write_archives(spark.read.parquet(f"{folder}/pages.parquet"), "page_id", "url", "html", path):
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    records = read_archives(spark, path, payloads=False)
    checked = F.when(F.col("problem").isNull(), F.col("record_id")).otherwise(F.raise_error(F.concat("archive", F.lit(": "), "problem")))
    return records.select(checked.cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
