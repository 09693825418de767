"""Write pages to WARC archives and read them back, tolerating corruption.

Tasks stream files through PyArrow filesystems, so a folder can be a shared mount or any URI that
both PyArrow and Spark can open.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartspark.llm.tasks import Batches, batch_by_weight
from chartspark.llm.warc_format import TolerantWarcReader, digest, encode_record
from chartspark.operators.joins import broadcast_if_small, lookup
from chartspark.workspace import HadoopFileSystem, materialize

SPAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BYTES_PER_BATCH = 1 << 23
_BYTES_PER_SPAN = 1 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> int:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. A null URL is written as `about:blank`.
    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest `page_id` is
    written as a response and the rest as revisit records. Rows tied on that ID are all written as
    responses, as are duplicates whose IDs are all null.

    `folder` must be new or empty. Each partition is written to one temporary file and renamed on
    completion, so a retried task overwrites its own output without creating duplicates.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    if fs.find(f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    folder = fs.make(folder)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8("url").alias("url")
    hashed_pages = pages.select(
        "page_id", url, payload.alias("payload"), F.sha2(payload, 256).alias("key")
    )
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies"),
        "originals",
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    record_counts = hashed_pages.join(
        broadcast_if_small(originals)(originals), "key", "left"
    ).mapInArrow(partial(_write_partition, folder, date, compress), "records long")
    return record_counts.agg(F.sum("records")).first()[0] or 0


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _write_partition(
    folder: str, date: str, compress: bool, batches: Batches
) -> Batches:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    task_context, num_records = TaskContext.get(), 0
    fs, path = _resolve_filesystem(folder)
    filename = f"part-{task_context.partitionId():05d}.warc{'.gz' if compress else ''}"
    temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}"
    with fs.open_output_stream(temp_path, None, buffer_size=1 << 20) as file:
        for page in chain([first_page], pages):
            file.write(_encode_page(page, date, compress))
            num_records += 1
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"records": [num_records]})


def _encode_page(page: dict, date: str, compress: bool) -> bytes:
    original_id = page["original_id"]
    payload = page["payload"]
    is_original = original_id is not None and original_id == page["page_id"]
    is_revisit = original_id is not None and not is_original
    # Use a deterministic UUID so independent tasks derive the same ID for a revisited response.
    original_urn = uuid.uuid5(
        uuid.NAMESPACE_OID, f"{date} {page['key']} {original_id}"
    ).urn
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{original_urn if is_original else uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{original_urn}>" if is_revisit else None,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    return encode_record(headers, block, compress)


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 29,
    split_bytes: int = 1 << 31,
) -> DataFrame:
    """Read records and quarantined spans from all files under a folder or glob as `SPAN_SCHEMA`.

    A valid record passes every check: gzip framing and checksum, version line, mandatory headers,
    length, terminator and digest. On failure, the reader resynchronizes at the next valid gzip
    member or version line and emits the skipped bytes as one row with `damage` set and no headers.
    Every byte belongs to a record or a quarantined span, and rows from the same gzip member share
    its offset and length. Members of any size are streamed, and records with valid digests are
    recovered from corrupt multi-record members. Records over `max_record_bytes` are quarantined.

    Files over `split_bytes` produce the same rows, but are split across tasks and read twice.
    """
    file_listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = file_listing.select("path", F.lit(0).cast("long"), "length").toDF(
        "path", "start", "end"
    )
    is_large = F.col("end") > split_bytes
    splits = files.where(~is_large)
    large_files = files.where(is_large)
    if not large_files.isEmpty():
        splits = splits.union(
            _plan_file_splits(large_files, max_record_bytes, split_bytes)
        )
    return splits.mapInArrow(
        partial(_read_file_splits, max_record_bytes), from_arrow_schema(SPAN_SCHEMA)
    )


def _plan_file_splits(
    files: DataFrame, max_record_bytes: int, split_bytes: int
) -> DataFrame:
    """Split files at record boundaries about every `split_bytes`, keeping each span intact.

    A scan that starts mid-record may mistake an archive embedded in the payload for top-level
    records. Each split is therefore read to its end to propose the next split offset, which is
    discarded if the last record of an earlier split extends past it.
    """
    splits = files.select(
        "path",
        F.explode(F.sequence("start", F.col("end") - 1, F.lit(split_bytes))).alias(
            "start"
        ),
    )
    num_splits = splits.count()
    candidate_offsets = splits.repartition(num_splits, "path", "start").mapInArrow(
        partial(_propose_split_offsets, max_record_bytes, split_bytes),
        "path string, start long, cut long",
    )
    file_window = Window.partitionBy("path")
    offsets = candidate_offsets.select(
        "path", F.max("cut").over(file_window.orderBy("start")).alias("end")
    )
    end_offsets = materialize(
        offsets.dropna().union(files.select("path", "end")).distinct(), "cuts"
    )
    start = F.lag("end", default=0).over(file_window.orderBy("end")).alias("start")
    return end_offsets.select("path", start, "end").repartition(
        num_splits, "path", "start"
    )


def _propose_split_offsets(
    max_record_bytes: int, split_bytes: int, batches: Batches
) -> Batches:
    def find_next_offset(path: str, start: int) -> int | None:
        with _open_input_file(path) as file:
            return TolerantWarcReader(file, max_record_bytes).following(
                start, start + split_bytes
            )

    for batch in batches:
        offsets = [find_next_offset(**split) for split in batch.to_pylist()]
        yield batch.append_column("cut", pa.array(offsets, pa.int64()))


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _read_file_splits(max_record_bytes: int, batches: Batches) -> Batches:
    def read_split(path: str, start: int, end: int) -> Iterator[dict]:
        with _open_input_file(path) as file:
            for span in TolerantWarcReader(file, max_record_bytes).between(start, end):
                record = span.record._asdict() if span.record else {}
                yield {"file": path, **span._asdict(), **record}

    def estimate_row_bytes(row: dict) -> int:
        return _BYTES_PER_SPAN + len(row.get("payload", b""))

    row_iterators = (
        read_split(**split) for batch in batches for split in batch.to_pylist()
    )
    for rows in batch_by_weight(
        chain.from_iterable(row_iterators), estimate_row_bytes, _BYTES_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(rows, SPAN_SCHEMA)


def catalog(spans: DataFrame) -> DataFrame:
    """Return each span's metadata, including the size and hex SHA-1 of its stored payload."""
    headers = F.col("headers")
    return spans.select(
        "file",
        "offset",
        "length",
        "damage",
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )


def get_quarantined_spans(spans: DataFrame) -> DataFrame:
    """Return `file`, `offset`, `length` and `damage` for quarantined spans or catalog entries."""
    return spans.where(F.col("damage").isNotNull()).select(
        "file", "offset", "length", "damage"
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return valid `catalog` records, giving each revisit its response's payload size and digest.

    `refers_to` is that response's page ID. All three columns are null if the response is missing.
    """
    records = entries.where(F.col("damage").isNull()).drop("damage")
    is_revisit = F.col("record_type") == "revisit"
    payload_cols = ["payload_bytes", "payload_digest"]
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    ).dropDuplicates(["original"])
    revisits = lookup(
        records.where(is_revisit).drop(*payload_cols), originals, ["original"]
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)
