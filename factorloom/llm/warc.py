"""Write web pages to compressed WARC archives, and read archives of any size in parallel without an index.

Tasks access files through PyArrow, so a folder may be on a shared mount, HDFS, S3 or GCS.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.corpus import deduplicate_by_id
from factorloom.llm.warc_format import ArchiveReader, Record, encode_record, sha1_base32
from factorloom.operators.groups import lookup_join
from factorloom.runtime import checkpoint, collect_aggregates, shuffle_partitions
from factorloom.sources import files
from factorloom.validation import require_columns

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"
_TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new folder and return each file's ``path`` and ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records. The id is stored in the ``WARC-Page-ID`` header. Null html
    is written as an empty payload, a missing url is replaced with a URN, and invalid URI characters are
    percent-encoded. Rows with a null id are ignored, rows that share an id count as one page, and empty input
    produces a folder with no archives.

    Each task writes a temporary file and renames it on completion, so failed or retried attempts leave no partial
    archive.
    """
    spark = pages.sparkSession
    require_columns(pages, ["page_id", "url", "html"])
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    joined = lookup_join(payloads, originals, ["content"]).select(
        "page_id", "url", "payload", "original"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition, files.qualify_path(spark, folder), date, level
    )
    archives = checkpoint(
        joined.mapInArrow(write_partition, "path string, n_records bigint")
    )
    files.create_marker(spark, files.join_child_path(folder, "_SUCCESS"))
    return archives


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 4 << 20,
    report_damage: bool = False,
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path``, one row per record.

    Files are split into ranges of ``split_bytes``. A task scans its range for the gzip magic bytes, validates each
    candidate by decompressing it and parsing its header, and reads the records that start in the range.
    ``payload_digest`` is computed from the bytes read, and ``headers`` holds all fields, keyed by lower-case name.
    Corrupt data raises an error. With ``report_damage``, it produces a row of type ``damaged`` instead, and reading
    resumes at the next sequence of valid records.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes)
    )
    ranges = listing.select("path", F.explode(starts).alias("start"))
    n_ranges = collect_aggregates(ranges, n=F.count("*"))["n"]
    n_tasks = max(
        min(n_ranges, shuffle_partitions(spark)),
        math.ceil(n_ranges * split_bytes / _TASK_BYTES),
        1,
    )
    read_partition = partial(_read_ranges, split_bytes, report_damage)
    return ranges.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Fill each revisit record's ``columns`` from the response it refers to, or with nulls if that is missing."""
    records = checkpoint(records)
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop(*columns)
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), *columns
    )
    referenced_responses = lookup_join(
        responses, revisits.select("refers_to").distinct(), ["refers_to"], "inner"
    )
    resolved = lookup_join(
        revisits, referenced_responses.dropDuplicates(["refers_to"]), ["refers_to"]
    )
    return records.where(~is_revisit).unionByName(resolved)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _write_partition(
    folder: str, date: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in pa.table(batch).to_batches(256)
        for page in chunk.to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    task_context = TaskContext.get()
    filename = f"pages-{task_context.partitionId():06d}.warc.gz"
    fs, output_dir = _resolve_filesystem(folder)
    temp_path = f"{output_dir}/_{filename}.{task_context.taskAttemptId()}.open"
    n_records = 0
    fs.create_dir(output_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_encode_page_record(page, folder, date, level))
            n_records += 1
    fs.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "n_records": [n_records]})


def _encode_page_record(page: dict, folder: str, date: str, level: int) -> bytes:
    def build_record_id(row: dict) -> str:
        return "<{}>".format(
            uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}#{row['page_id']}").urn
        )

    def build_target_uri(row: dict) -> str:
        return quote(row["url"] or f"urn:page:{row['page_id']}", safe=_URI_PUNCTUATION)

    payload = page["payload"]
    original = page["original"] or page
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Page-ID": quote(str(page["page_id"])),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    if original["page_id"] == page["page_id"]:
        return encode_record(fields, http_header + payload, level)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, http_header, level)


def _read_ranges(
    split_bytes: int, report_damage: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, start in (
        split.values() for batch in batches for split in batch.to_pylist()
    ):
        fs, file_path = _resolve_filesystem(path)
        rows, n_bytes = [], 0
        with fs.open_input_file(file_path) as file:
            for offset, record in ArchiveReader(file).records(
                start, start + split_bytes
            ):
                if record is None and not report_damage:
                    raise ValueError(f"{path} is damaged at byte {offset}")
                rows.append({"path": path, "offset": offset, **_record_to_row(record)})
                n_bytes += len(record.block) if record else 0
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record | None) -> dict:
    if record is None:
        return {"record_type": "damaged"}
    fields, payload = record.fields, record.payload
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "headers": fields,
        "payload": payload,
        "payload_digest": sha1_base32(payload),
    }
