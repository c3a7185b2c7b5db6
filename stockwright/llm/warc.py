"""Write web pages to deduplicated WARC archives, and read archives with corruption recovery."""

import io
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockwright.llm.warc_format import (
    EMPTY_MEMBER,
    MAX_RECORD_BYTES,
    CorruptRange,
    Record,
    RecoveringWarcReader,
    compress_record,
)
from stockwright.operators.joins import join_skewed_to_aggregate
from stockwright.sources import files
from stockwright.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "WARC-Page-ID"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("damage", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)
_BATCH_BYTES = 1 << 22

_log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row to a new directory, with one `.warc.gz` file per partition.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the smallest integer id become response records
    and the rest become revisit records that reference them. Rows with a null id are never
    referenced. A null URL becomes `about:blank`, and spaces and control characters in URLs are
    percent-encoded. Duplicate rows each get a record, with the same record id. Other columns are
    ignored, and empty input produces no records.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    canonical_page = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "url")))
    digest_groups = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(canonical_page.alias("original"), F.count("*").alias("count"))
    )
    duplicates = materialize(digest_groups.where(F.col("count") > 1).drop("count"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (_build_page_record(page, date) for page in batch.to_pylist())
            lines = [
                _strip_last_byte(compress_record(*record, compression_level))
                for record in records
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = hashed_pages.join(duplicates, "digest", "left").mapInArrow(
        encode, "line binary"
    )
    lines.select(F.col("line").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    files.change_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = 4 * MAX_RECORD_BYTES,
) -> DataFrame:
    """Read all valid records and corrupt ranges from the `.warc` and `.warc.gz` files at `path`.

    All rows have file, offset and length. Valid records also have header `fields` (with lowercase
    names) and a payload. Quarantined ranges instead have `damage`, the failure reason. Reading
    resumes at the next valid gzip member or version line. The result is empty if no files match or
    all of them are empty.

    Files on filesystems that PyArrow can access are streamed, with one task per `split_bytes`; the
    split size does not affect the result. On other filesystems, Spark loads each file in full.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    archives = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    if _can_stream(files.qualify_path(spark, path)):
        splits = _plan_splits(archives, split_bytes)
    else:
        splits = archives.selectExpr("path", "0 AS start", "length AS end", "content")

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with _open(split["path"], split.get("content")) as file:
                reader = RecoveringWarcReader(file, max_record_bytes)
                for entry in reader.between(split["start"], split["end"]):
                    rows.append(_entry_to_row(split["path"], entry))
                    buffered_bytes += len(rows[-1].get("payload", b"")) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    return splits.mapInArrow(read_splits, from_arrow_schema(_ENTRY_SCHEMA))


def quarantined(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges from the output of `read_archives`."""
    return entries.where(F.col("damage").isNotNull()).select(
        "file", "offset", "length", "damage"
    )


def build_page_index(entries: DataFrame) -> DataFrame:
    """Build a page index from the output of `read_archives`, resolving revisit records.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to and url. The size
    and SHA-256 are computed from the payload as read; revisits use the referenced response's.
    Both are null, as is refers_to, if that response is missing. Corrupt ranges trigger a warning.
    """
    fields = F.col("fields")
    metadata = materialize(
        entries.select(
            "length",
            "damage",
            fields[_PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            fields["warc-target-uri"].alias("url"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "holder"
            ),
        )
    )
    n_corrupt, corrupt_bytes = (
        metadata.where(F.col("damage").isNotNull())
        .agg(F.count("*"), F.sum("length"))
        .first()
    )
    if n_corrupt:
        _log.warning("quarantined %d bytes in %d gaps", corrupt_bytes, n_corrupt)

    payload_cols = ["payload_bytes", "payload_digest"]
    responses = metadata.where(F.col("record_type") == "response")
    canonical = F.min(
        F.struct(F.col("page_id").alias("refers_to"), *payload_cols)
    ).alias("held")
    originals = responses.groupBy("holder").agg(canonical).select("holder", "held.*")
    revisits = metadata.where(F.col("record_type") == "revisit").drop(*payload_cols)
    pages = responses.unionByName(
        join_skewed_to_aggregate(revisits, originals, "holder"), True
    )
    return pages.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _build_page_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    digest = page["digest"]
    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and original["id"] != page["id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields[_PAGE_ID_FIELD] = str(page["id"])
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "about:blank"
    )


def _strip_last_byte(member: bytes) -> bytes:
    """Strip a gzip member's last byte, which the text writer restores as the line separator.

    Spark's writer is used because it commits only complete files on any filesystem. The last byte
    is the most significant byte of the uncompressed size, so it is 0 below 16 MiB. Larger records
    are padded with an empty member.
    """
    return (member + EMPTY_MEMBER if member[-1] else member)[:-1]


def _can_stream(uri: str) -> bool:
    try:
        pyarrow.fs.FileSystem.from_uri(quote(uri, safe=":/@"))
    except (pa.ArrowException, OSError):
        return False
    return True


def _plan_splits(archives: DataFrame, split_bytes: int) -> DataFrame:
    """Return (path, start, end) splits. Each split after a file's first gets its own partition."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = archives.select("path", F.explode(starts).alias("start"))
    splits = splits.withColumn("end", F.col("start") + split_bytes)
    remaining = splits.where("start > 0")
    if count := remaining.count():
        return splits.where("start = 0").union(
            remaining.repartitionByRange(count, "path", "start")
        )
    return splits


def _open(path: str, content: bytes | None) -> io.BytesIO | pa.NativeFile:
    if content is not None:
        return io.BytesIO(content)
    filesystem, file_path = pyarrow.fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return filesystem.open_input_file(file_path)


def _entry_to_row(path: str, entry: Record | CorruptRange) -> dict:
    location = {"file": path, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, CorruptRange):
        return location | {"damage": entry.reason}
    return location | {"fields": entry.fields, "payload": entry.payload}
