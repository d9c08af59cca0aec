"""Write pages to WARC files and read them back, recovering records from corrupt files.

Tasks stream the files directly, so no file has to fit in memory. The directory must therefore be
on a file system that both Arrow and Spark can access.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillwatch.functions.columns import sha256
from stillwatch.llm.warc_format import (
    Gap,
    format_record,
    compress_gzip_member,
    recover_records,
    sha1_base32,
)
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize
from stillwatch.sources.filesystem import Location, create_in_task, open_in_task

TARGET_FILE_BYTES = 10**9

# Constants used when writing records.
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "X-Page-ID"

ENTRIES_SCHEMA = (
    "path string, offset bigint, length bigint, problem string, record_type string, "
    "record_id string, refers_to_record string, page_id string, url string, date string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)

_BATCH_BYTES = 2**22
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one WARC record per row to a new subdirectory and return each file's ``path`` and size.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is written as a
    response record and the others as revisit records that refer to it. Rows with a null id, or tied
    for the largest id, are also written as responses. A missing ``url`` defaults to the record id.
    Each record is a separate gzip member. Files become visible only once complete, and the result
    lists only files from successful tasks.
    """
    run_id = uuid.uuid4()
    sc = pages.sparkSession.sparkContext
    run_dir = Location(sc, f"{output_dir}/{run_id.hex}").make_folder().qualified()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            compress_gzip_member(_format_page_record(row, run_id, date), gzip_level)
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            filename = (
                f"pages-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            )
            with create_in_task(run_dir, filename) as file:
                bytes_written = 0
                for member in chain([first_member], members):
                    bytes_written += file.write(member)
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {"path": [f"{run_dir}/{filename}"], "bytes": [bytes_written]}
            )

    records = _with_revisit_targets(pages, min_revisit_bytes)
    return materialize(records.mapInArrow(write_files, "path string, bytes bigint"))


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page that each revisit refers to, null for responses."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payload_hash = F.unhex(sha256(payload))
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), payload_hash.alias("key")
    )
    originals = materialize(
        hashed_pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("key")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
        .drop("pages")
    )
    joined = Lookup(originals, "key").join(hashed_pages, "left")
    return joined.withColumn(
        "original", F.expr("if(page_id < original.page_id, original, null)")
    )


def _format_page_record(page: dict, run_id: uuid.UUID, date: str) -> bytes:
    def build_id_and_uri(row: dict) -> tuple[str, str]:
        urn = uuid.uuid5(run_id, f"{row['page_id']} ".encode() + page["key"]).urn
        return f"<{urn}>", quote(row["url"] or urn, _URI_SAFE_CHARS)

    record_id, uri = build_id_and_uri(page)
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = page["page_id"]
    if original:
        fields["WARC-Refers-To"], fields["WARC-Refers-To-Target-URI"] = (
            build_id_and_uri(original)
        )
        fields |= {"WARC-Refers-To-Date": date, "WARC-Profile": REVISIT_PROFILE}
    return format_record(
        fields, HTTP_HEADER % len(payload) + (b"" if original else payload)
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` and ``.warc.gz`` file under a directory."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(input_dir, "binaryFile", **options).select("path")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the files in ``path`` into one `ENTRIES_SCHEMA` row per valid record or corrupt range.

    A corrupt range is a byte range that failed gzip checksum, header, length or digest validation.
    Its row contains only ``path``, ``offset``, ``length`` and ``problem`` (null for valid records),
    and is also logged by the task. Records after a corrupt range are recovered. Payload size and
    digest are computed from the bytes read, so they are null for revisits; see `resolve_revisits`.
    Null paths and empty files produce no rows, and duplicate paths are read only once.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRIES_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_archive_entries(path, payloads):
                rows.append(row)
                buffered_bytes += 1024 + len(row.get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = files.select("path").dropna().distinct()
    entries = paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_files, ENTRIES_SCHEMA
    )
    return materialize(
        entries.withColumn("page_id", F.col("page_id").try_cast("bigint"))
    )


def _read_archive_entries(path: str, payloads: bool) -> Iterator[dict]:
    with open_in_task(path) as file:
        for entry in recover_records(file):
            row = {"path": path, "offset": entry.offset, "length": entry.length}
            if isinstance(entry, Gap):
                logging.getLogger(__name__).warning(
                    "quarantined in %s: %s", path, entry
                )
                yield row | {"problem": entry.problem}
                continue
            get_field = entry.fields.get
            row |= {
                "record_type": get_field("warc-type"),
                "record_id": get_field("warc-record-id"),
                "refers_to_record": get_field("warc-refers-to"),
                "page_id": get_field(PAGE_ID_FIELD.lower()),
                "url": get_field("warc-target-uri"),
                "date": get_field("warc-date"),
            }
            if row["record_type"] != "revisit":
                payload = entry.payload
                row |= {
                    "payload_bytes": len(payload),
                    "payload_digest": sha1_base32(payload),
                }
                row["payload"] = payload if payloads else None
            yield row


def quarantined(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges from the output of `read_archives`."""
    return entries.where("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return the valid records from `read_archives`, with revisit payloads filled in.

    Each revisit gets the payload columns of the response it refers to, and that response's
    ``page_id`` as ``refers_to``. These columns remain null if the response is missing.
    """
    records = entries.where("problem IS NULL").drop("problem")
    payload_cols = ("payload_bytes", "payload_digest", "payload")
    non_revisits, revisits = (
        records.where(f"record_type {op} 'revisit'") for op in ("!=", "=")
    )
    referenced_ids = revisits.selectExpr("refers_to_record AS record_id").distinct()
    originals = materialize(
        non_revisits.join(referenced_ids, "record_id", "left_semi")
        .selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
        )
        .dropDuplicates(["refers_to_record"])
    )
    lookup = Lookup(originals, "refers_to_record", narrow_facts=True)
    resolved = lookup.join(revisits.drop(*payload_cols), "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
