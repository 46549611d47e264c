"""Write pages as WARC files and read them back, recovering intact records from corrupt files."""

from __future__ import annotations

import base64
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybrook.llm.batches import CHUNK_BYTES, map_chunks
from tallybrook.llm.corpus import broadcast_if_small, materialize, to_valid_utf8
from tallybrook.llm.decisions import join_decisions
from tallybrook.llm.warc_records import (
    EMPTY_GZIP_MEMBER,
    Gap,
    Record,
    build_record,
    gzip_member,
    scan_records,
    sha1_base32,
)
from tallybrook.storage import FileSystem

ENTRY_SCHEMA = """file string, part long, offset long, size long, gap_reason string,
    record_type string, record_id string, url string, page_id long, refers_to long,
    payload_bytes long, payload_digest string, fields map<string, string>"""

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE
)

# Spark loads a whole file into one task. Larger files are streamed via Arrow in splits this size.
PART_BYTES = 256 << 20


def write_warc(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the lowest
    ``page_id`` (nulls last) become response records and the rest become revisit records. A null
    ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Each partition
    becomes one ``.warc.gz`` file. Spark commits the files, so task retries leave no duplicates.
    """
    html = coalesce(col("html").cast("string"), lit(""))
    pages_df = pages_df.select(
        col("page_id").cast("long"),
        coalesce(to_valid_utf8("url"), lit("about:blank")).alias("url"),
        html.cast("binary").alias("text"),
    ).withColumn("content", unhex(sha2("text", 256)))
    sort_key = struct(isnull("page_id"), "page_id", "url")
    originals_df = (
        pages_df.where(length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(count("*").alias("pages"), F.min(sort_key).alias("original"))
        .where("pages > 1")
        .selectExpr(
            "content", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    joined_df = join_decisions(
        pages_df, materialize(originals_df, "originals"), "left", "content"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialise(chunk: pa.RecordBatch) -> dict:
        members = (
            gzip_member(_build_page_record(date, **page)) for page in chunk.to_pylist()
        )
        return {"value": [_strip_trailing_zero(member) for member in members]}

    lines_df = map_chunks(joined_df, serialise, "value binary").select(
        col("value").cast("string")
    )
    lines_df.write.text(path, compression="none", lineSep="\0")
    fs = FileSystem(pages_df.sparkSession, path)
    for name in fs.names(path):
        if name.endswith(".txt"):
            fs.move(f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz")


def read_warc(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    payloads: bool = True,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per intact record in the plain or gzipped archives at ``path``.

    Corrupt byte ranges are logged with a ``gap_reason`` in a new table at ``quarantine_path``. Both
    outputs locate rows by ``file``, ``offset`` and ``size``, and together cover each file exactly.
    For a revisit record, ``payload_bytes`` and ``payload_digest`` describe the original payload.
    Empty files produce no rows. Files over ``part_bytes`` must be on a file system Arrow can read.
    """
    entries_df = materialize(
        _scan_archives(spark, path, payloads, part_bytes), "warc-entries"
    )
    entries_df = _drop_nested_entries(entries_df)
    gaps_df = entries_df.where("gap_reason IS NOT NULL").select(
        "file", "offset", "size", "gap_reason"
    )
    gaps_df.write.parquet(quarantine_path)
    return entries_df.where("gap_reason IS NULL").drop("gap_reason")


def _scan_archives(
    spark: SparkSession, path: str, payloads: bool, part_bytes: int
) -> DataFrame:
    """Return the records and gaps in every split of every file."""
    schema = StructType.fromDDL(ENTRY_SCHEMA + (", payload binary" if payloads else ""))
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                name, size, content, start = (value.as_py() for value in row)
                with _open_archive(name, content) as file:
                    entries = scan_records(file, size, range(start, start + part_bytes))
                    yield from _to_record_batches(
                        {"file": name, "part": start}, entries, arrow_schema
                    )

    files_df = spark.read.format("binaryFile").load(path)
    is_small = col("length") <= part_bytes
    small_files_df = files_df.where(is_small).selectExpr(
        "path", "length", "content", "0L AS part"
    )
    splits_df = files_df.where(~is_small).selectExpr(
        "path",
        "length",
        "binary(NULL)",
        f"explode(sequence(0L, length - 1, {part_bytes}))",
    )
    repartitioned_df = splits_df.repartition(spark.sparkContext.defaultParallelism)
    return small_files_df.union(repartitioned_df).mapInArrow(scan_partition, schema)


def _drop_nested_entries(entries_df: DataFrame) -> DataFrame:
    """Drop entries located inside a record from an earlier split, such as a nested archive."""
    preceding = (
        Window.partitionBy("file")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps_df = (
        entries_df.groupBy("file", "part")
        .agg(F.min("offset").alias("start"), expr("max(offset + size) AS end"))
        .withColumn("covered", F.max("end").over(preceding))
        .where("start < covered")
    )
    overlaps_df = broadcast_if_small(
        materialize(overlaps_df.drop("start", "end"), "warc-overlaps")
    )
    joined_df = entries_df.join(overlaps_df, ["file", "part"], "left")
    return joined_df.where("offset >= coalesce(covered, 0)").drop("part", "covered")


def _build_page_record(
    date: str,
    content: bytes,
    page_id: int | None,
    url: str,
    text: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    def make_record_id(page: int | None, uri: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {page} {content.hex()}').urn}>"

    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(text)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id, original_url),
            "WARC-Refers-To-Target-URI": quote(original_url, URL_PUNCTUATION),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    header = f"{header}Content-Length: {len(text)}\r\n\r\n".encode()
    return build_record(fields, header if is_revisit else header + text)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. Larger members are padded with an empty member so that they also end in zero.
    """
    return (member if member.endswith(b"\0") else member + EMPTY_GZIP_MEMBER)[:-1]


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, fs_path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", path), ":/@")
    )
    # Without buffering, every small read would be a separate request to the object store.
    return io.BufferedReader(fs.open_input_file(fs_path), CHUNK_BYTES)


def _to_record_batches(
    source_fields: dict, entries: Iterable[Record | Gap], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for entry in entries:
        details = (
            {"gap_reason": entry.reason} if isinstance(entry, Gap) else _details(entry)
        )
        rows.append(
            {**source_fields, "offset": entry.offset, "size": entry.size, **details}
        )
        batch_bytes += entry.size + len(details.get("payload", b""))
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _details(record: Record) -> dict:
    fields = record.fields
    size = len(record.payload)
    digest = sha1_base32(record.payload)
    if fields["warc-type"] == "revisit":
        size = (
            int(match[1])
            if (match := CONTENT_LENGTH_PATTERN.search(record.http_header))
            else None
        )
        digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id", "")),
        "refers_to": _parse_long(fields.get("refers-to-page-id", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "fields": fields,
        "payload": record.payload,
    }


def _parse_sha1_digest(field: str) -> str | None:
    algorithm, _, digest = field.upper().partition(":")
    if re.fullmatch("[0-9A-F]{40}", digest):
        digest = base64.b32encode(bytes.fromhex(digest)).decode()
    return digest if algorithm == "SHA1" else None


def _parse_long(field: str) -> int | None:
    is_long = re.fullmatch("-?[0-9]{1,19}", field) and -(2**63) <= int(field) < 2**63
    return int(field) if is_long else None
