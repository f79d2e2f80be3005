"""WARC archives of web pages, compressed record by record with a shared dictionary.

A Zstandard dictionary is trained on sample records. Each archive opens with a
skippable frame that holds it, then every record is a frame of its own, so one
record can be read without its neighbours yet compresses like part of a large
file. Pages with equal content are stored once; the others point to it.
"""

from __future__ import annotations

import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from io import BufferedReader
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.operators.spread import spread_join
from ledgerline.workspace import fresh_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 110_000
SAMPLE_RECORDS = 1_000
SAMPLE_RECORD_BYTES = 32_768
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVED = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _record_id(page_id: object) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(
    page_id: object, url: str | None, payload: bytes, size: int, sha1: str, refers_to: object, date: str
) -> bytes:
    """One record: the page as an HTTP response, or only its head if another record holds the payload of that size."""
    revisit = not pd.isna(refers_to)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if revisit:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def trained_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; the records' own start where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def _records(rows: pd.DataFrame, date: str) -> Iterator[bytes]:
    for row in rows.itertuples(index=False):
        yield warc_record(row.page_id, row.url, (row.html or "").encode(), row.size, row.sha1, row.refers_to, date)


def _linked_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages with the size and digest of their content; those that another page holds it for name that one.

    However often a content occurs, only ids and digests meet by digest. The
    content itself is dealt out by page, and revisits go without it.
    """
    filled = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", filled.alias("html"), F.octet_length(filled).alias("size"), F.sha1(filled).alias("sha1"))
    shared = rows.where(F.col("size") >= least_bytes)
    holders = shared.groupBy(F.col("sha1").alias("held")).agg(F.max("page_id").alias("holder"))
    holds = (F.col("sha1") == F.col("held")) & F.col("page_id").eqNullSafe(F.col("holder"))
    nobody = F.lit(None).cast("long").alias("refers_to")
    responses = rows.where(F.col("size") < least_bytes).unionByName(shared.join(holders.hint("merge"), holds, "left_semi"))
    others = shared.drop("html").join(holders.hint("merge"), holds, "left_anti")
    revisits = spread_join(others, holders.withColumnRenamed("held", "sha1"), ["sha1"], "page_id")
    return responses.select("*", nobody).unionByName(
        revisits.withColumnRenamed("holder", "refers_to"), allowMissingColumns=True
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every page to ``.warc.zst`` files under ``folder``; returns (path, n_records) per file.

    Of pages with equal content of at least ``least_bytes`` bytes, the one
    with the largest page_id holds it and the others become revisits; shorter
    content is always stored. Null content is empty. Rows that repeat the
    holder's id and content are stored again. The dictionary is trained on at
    most ``SAMPLE_RECORDS`` records. Files that a retried task left behind are
    not listed in the result.
    """
    rows = _linked_pages(pages, least_bytes)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Choose by id first: only the chosen records travel to the driver, however many tasks read the pages.
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS)
    sample = (
        pages.join(F.broadcast(chosen.distinct()), "page_id", "left_semi")
        .select("page_id", "url", F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_RECORD_BYTES).alias("html"))
        .select("*", F.octet_length("html").alias("size"), F.sha1("html").alias("sha1"), F.lit(None).cast("long").alias("refers_to"))
    )
    dictionary = trained_dictionary(list(_records(sample.toPandas(), date)))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        out, path, count = None, f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
        for batch in batches:
            if out is None:
                files, place = FileSystem.from_uri(path)
                files.create_dir(place.rpartition("/")[0], recursive=True)
                out = files.open_output_stream(place, compression=None)
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for record in _records(batch, date):
                out.write(compressor.compress(record))
            count += len(batch)
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "n_records": [count]})

    return staged(rows.mapInPandas(write, "path string, n_records long"), "archives")


def _fields(stream: BufferedReader) -> dict[str, str]:
    """Header fields up to the empty line."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def archived_records(path: str) -> Iterator[tuple]:
    """Each record of an archive: id, url, type, holder, payload size and digest, and the payload.

    Size and digest of a response are those of the payload as it was read; a
    ValueError is raised if its header gives others.
    """
    files, place = FileSystem.from_uri(path)
    with files.open_input_stream(place, compression=None) as raw:
        _, size = struct.unpack("<II", raw.read(8))
        dictionary = zstandard.ZstdCompressionDict(raw.read(size))
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(raw, read_across_frames=True)
        stream = BufferedReader(reader, 1 << 16)
        while stream.readline():
            fields = _fields(stream)
            length = int(fields["Content-Length"])
            head, _, payload = stream.read(length).partition(b"\r\n\r\n")
            stream.read(4)
            page_id = _page_id(fields["WARC-Record-ID"])
            said = int(head.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if fields["WARC-Type"] == "response" and said != (len(payload), b32encode(sha1(payload).digest()).decode()):
                raise ValueError(f"{path}: the payload of page {page_id} is damaged, it differs from its header")
            yield page_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")), *said, payload


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives listed by ``path`` (see ``ARCHIVED``), read as a stream."""
    names = [part.split(" ")[0] for part in ARCHIVED.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch.path):
            held = []
            for *row, _ in archived_records(path):
                held.append(row)
                if len(held) == 10_000:
                    yield _frame(held, names)
                    held = []
            yield _frame(held, names)

    return archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism).mapInPandas(read, ARCHIVED)


def _frame(rows: list, names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, lake_folder: str) -> DataFrame:
    """The whole ``pages`` table written to archives and read back."""
    pages = spark.read.parquet(f"{lake_folder}/pages.parquet")
    return read_archives(write_archives(pages, fresh_folder(spark, "warc"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
