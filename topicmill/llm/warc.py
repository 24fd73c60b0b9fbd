"""Read and write web archives (``.warc.zst``). Files are streamed, so memory use stays low regardless of file size."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha1, struct, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from topicmill.llm import warc_format
from topicmill.llm.batches import split_batches_by_bytes
from topicmill.llm.columns import text_or_empty
from topicmill.llm.skew import build_lookup_table
from topicmill.sources import storage
from topicmill.sources.task_files import arrow_path, qualify_path

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUFFER_BYTES, _BATCH_BYTES = 1 << 20, 4 << 20
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
# Output columns that map directly to a WARC header field.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "page_id": PAGE_ID_FIELD.lower(),
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys([*_FIELD_COLUMNS, "payload_digest", "problem"], pa.string())
    | {"payload": pa.binary()}
)


def _record_to_row(path: str, offset: int, record: warc_format.Record | str) -> dict:
    if isinstance(record, str):
        return {"path": path, "offset": offset, "problem": record}
    header_values = {
        column: record.fields.get(field) for column, field in _FIELD_COLUMNS.items()
    }
    digest = record.digest.hex() if record.digest else None
    return header_values | {
        "path": path,
        "offset": offset,
        "payload_digest": digest,
        "payload": record.payload,
    }


def _read_file(location: str) -> Iterator[pa.RecordBatch]:
    file_system, path = arrow_path(location)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        rows, n_bytes = [], 0
        for offset, record in warc_format.read_archive(stream):
            rows.append(_record_to_row(location, offset, record))
            n_bytes += 1024 + len(rows[-1].get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the archives in a directory (recursively) or matching a glob pattern, returning one row per record.

    Columns: ``path`` and ``offset`` of the frame, ``record_id``, ``record_type``, ``date``, ``url``,
    ``refers_to_record``, ``page_id`` (as written by ``write_archives``), ``payload_digest`` (hex SHA-1; for a
    revisit, of the original payload), ``problem`` and ``payload``. An invalid record yields a row with only ``path``,
    ``offset`` and ``problem`` set, so nothing is silently dropped. An empty file or directory yields no rows.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_file(path)

    # Spark lists the files and partitions them by size. Selecting only the path keeps it from opening them.
    files = spark.read.load(
        location, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    records = files.select("path").mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size, ``payload_bytes``, and add ``refers_to``.

    For a revisit, these are the payload size and page id of the referenced record, or null if it is missing.
    """
    metadata = records.withColumn("payload_bytes", length("payload").cast("long")).drop(
        "payload"
    )
    index = storage.store_table(metadata, "warc-index")
    is_revisit = col("record_type") == "revisit"
    original = F.max(struct("page_id", "payload_bytes")).alias("original")
    originals = build_lookup_table(
        index.where(~is_revisit), "record_id", original
    ).toDF("refers_to_record", "original")
    revisits = index.where(is_revisit).join(originals, "refers_to_record", "left")
    resolved_columns = {
        "payload_bytes": col("original.payload_bytes"),
        "refers_to": col("original.page_id"),
    }
    return index.where(~is_revisit.eqNullSafe(True)).unionByName(
        revisits.withColumns(resolved_columns).drop("original"), True
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def _format_page_record(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    original_id = page["original"]
    digest = page["digest"]
    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", _URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": warc_format.format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page_id,
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["html"])
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, digest),
        }
    return warc_format.format_record(
        fields, http_header if is_revisit else http_header + page["html"]
    )


def write_archives(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 1000
) -> int:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory; return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response,
    and the others become revisits without a payload. Each task writes a hidden temporary file and renames it after
    its partition, so a retried task leaves exactly one complete file.

    Null HTML is written as an empty payload and a null URL as ``about:blank``; invalid URI characters are
    percent-encoded. Records can be up to 256 MB. Duplicate rows produce identical records. A page with a null id has
    no id field, and becomes a revisit if a duplicate has an id. An empty input produces an empty directory. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    output_dir = qualify_path(spark, output_dir)
    file_system, path = storage.hadoop_path(spark, output_dir)
    if file_system.exists(path):
        raise FileExistsError(f"{output_dir} exists already")
    file_system.mkdirs(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, date)
            for batch in split_batches_by_bytes(batches, "html")
            for page in batch.to_pylist()
        )
        if first_record := next(records, None):
            arrow_fs, directory = arrow_path(output_dir)
            temp_path = f"{directory}/.{uuid.uuid4().hex}.unfinished"
            with arrow_fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                n_records = warc_format.write_archive(
                    stream, chain([first_record], records)
                )
            arrow_fs.move(
                temp_path,
                f"{directory}/part-{TaskContext.get().partitionId():05d}{SUFFIX}",
            )
            yield pa.record_batch({"n_records": [n_records]})

    payloads = pages.select(
        "page_id",
        col("url").cast("binary"),
        text_or_empty("html").cast("binary").alias("html"),
    )
    payloads = payloads.withColumn("digest", sha1("html"))
    large_payloads = payloads.where(length("html") >= min_revisit_bytes)
    originals = build_lookup_table(
        large_payloads,
        "digest",
        F.max("page_id").alias("original"),
        count("*").alias("n_copies"),
    )
    with_originals = payloads.join(
        originals.where("n_copies > 1").drop("n_copies"), "digest", "left"
    )
    return (
        with_originals.mapInArrow(write_partition, "n_records long")
        .agg(zeroifnull(F.sum("n_records")))
        .first()[0]
    )
