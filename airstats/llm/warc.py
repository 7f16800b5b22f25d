"""Write WARC archives with payload deduplication, and read archives that may be corrupt."""

import gzip
import logging
import re
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airstats import filesystem
from airstats.llm.batches import SLICE_BYTES, Batches
from airstats.llm.corpus import attach, materialise, deduplicate_by_id, semi_join_ids
from airstats.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    align_split,
    serialise_record,
    scan,
    format_sha1_digest,
)
from airstats.operators.joins import lookup_join
from airstats.task_files import create_output_folder, open_file, publish_file
from airstats.workspace import Stored

log = logging.getLogger(__name__)

SPLIT_BYTES = 128 * 1024 * 1024

_PAGE_URN = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:\s*([0-9]{1,18})\b", re.IGNORECASE)

_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "overruns": pa.bool_(),
        "reason": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID written by :func:`write_archives`; return null for any other ID."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast("long")


def _target_uri(url: str | None, page_id: int) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        url or f"{_PAGE_URN}{page_id}",
    )


def _serialise_page(page: dict[str, Any], date: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"], page["page_id"]),
        "WARC-Payload-Digest": format_sha1_digest(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD.format(len(page["payload"])).encode()
    if page["first_id"] is None:
        return serialise_record(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}{page['first_id']}>",
        "WARC-Refers-To-Target-URI": _target_uri(page["first_url"], page["first_id"]),
        "WARC-Refers-To-Date": date,
    }
    return serialise_record(fields | revisit_fields, http_headers)


def _write_archive(
    batches: Batches, folder_uri: str, date: str, compress: bool
) -> Batches:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    uri = f"{folder_uri}/pages-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    record_count = bytes_written = 0
    with publish_file(uri) as file:
        for page in chain([first_page], pages):
            record = _serialise_page(page, date)
            bytes_written += file.write(
                gzip.compress(record, compresslevel=6, mtime=0) if compress else record
            )
            record_count += 1
    yield pa.record_batch(
        {"file": [uri], "records": [record_count], "bytes": [bytes_written]}
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` of each page with a duplicate payload, plus the ID and URL of its first occurrence.

    Payloads are compared by SHA-256, because the SHA-1 used in the record headers has known collisions.
    """
    eligible = pages.where(F.octet_length("payload") >= min_bytes)
    digests = materialise(
        eligible.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    ).frame
    digest_groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("first_id"),
        F.min_by("url", "page_id").alias("first_url"),
        F.count("*").alias("pages"),
    )
    duplicate_digests = materialise(
        digest_groups.where(F.col("pages") > 1).drop("pages")
    )
    revisits = lookup_join(digests, duplicate_digests, ["digest"]).where(
        F.col("page_id") != F.col("first_id")
    )
    return revisits.select("page_id", "first_id", "first_url")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write one record per page (``page_id, url, html``) to a new ``folder`` and return ``file, records, bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` becomes a response
    record, and the rest become revisit records that refer to it and keep only their HTTP headers. Each partition
    is written to one archive, with one gzip member per record. ``date`` is the capture time and defaults to now.

    A null ``html`` is written as an empty payload, and a missing ``url`` falls back to a URN of the page ID. Rows
    are deduplicated by ``page_id`` and dropped if it is null. Other columns are ignored. Empty input writes no files.
    """
    folder_uri = create_output_folder(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    page_id = F.col("page_id").cast("long").alias("page_id")
    url = F.col("url").cast("string").alias("url")
    pages = deduplicate_by_id(pages.select(page_id, url, payload), "page_id")
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folder_uri=folder_uri, date=timestamp, compress=compress
    )
    with materialise(_find_revisits(pages, min_revisit_bytes)) as revisits:
        annotated_pages = attach(pages, revisits, ["page_id"], "left")
        return materialise(
            annotated_pages.mapInArrow(
                write_partition, "file string, records long, bytes long"
            )
        ).frame


def _record_columns(record: Record) -> dict[str, Any]:
    fields = record.fields
    http_headers = b""
    payload = record.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = record.block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        match = _HTTP_LENGTH.search(http_headers)
        columns = {
            "payload_digest": fields.get("warc-payload-digest"),
            "payload_bytes": match and int(match[1]),
        }
    else:
        columns = {
            "payload_digest": format_sha1_digest(payload),
            "payload_bytes": len(payload),
            "payload": payload,
        }
    return columns | {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
    }


def _scan_splits(batches: Batches) -> Batches:
    rows, buffered_size = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(split["file"]) as file:
            start, end = align_split(file, split["start"], split["end"])
            for item in scan(file, start, end):
                location = {
                    "file": split["file"],
                    "offset": item.offset,
                    "length": item.length,
                }
                columns = (
                    {"reason": item.reason}
                    if isinstance(item, Gap)
                    else _record_columns(item)
                )
                rows.append(
                    {**location, "overruns": item.offset + item.length > end, **columns}
                )
                buffered_size += sum(
                    len(value)
                    for value in rows[-1].values()
                    if isinstance(value, (str, bytes))
                )
                if buffered_size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                    rows, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files into byte ranges, keeping Spark's size-based partitioning and adding one task per extra split."""
    starts = F.explode(
        F.sequence(
            "start",
            F.greatest(F.col("end") - 1, "start"),
            F.lit(split_bytes).cast("long"),
        )
    )
    splits = files.select("file", starts.alias("start")).withColumn(
        "end", F.col("start") + split_bytes
    )
    extra_splits = splits.where(F.col("start") > 0)
    num_tasks = extra_splits.count()
    return (
        splits.where(F.col("start") == 0).union(extra_splits.repartition(num_tasks))
        if num_tasks
        else splits
    )


def _scan_archives(files: DataFrame, payloads: bool, split_bytes: int) -> Stored:
    """Scan ``files`` for records and gaps, with metrics for the gap count (``gaps``) and total gap bytes (``lost``)."""

    def read_splits(splits: DataFrame) -> DataFrame:
        items = splits.mapInArrow(_scan_splits, from_arrow_schema(_SCAN_SCHEMA))
        return items if payloads else items.drop("payload")

    is_gap = F.isnotnull("reason")
    gap_metrics = {
        "gaps": F.count_if(is_gap),
        "lost": F.sum(F.when(is_gap, F.col("length"))),
    }
    stored = materialise(
        read_splits(_plan_splits(files, split_bytes)),
        overruns=F.count_if("overruns"),
        **gap_metrics,
    )
    if not stored.metrics["overruns"]:
        return stored
    # A split boundary fell inside a record that contains nested records. Rescan those files without splitting.
    with stored, materialise(
        stored.frame.where("overruns").select("file").distinct()
    ) as overrun_files:
        valid_df = lookup_join(
            stored.frame, overrun_files, ["file"], "left_anti", spread_by=["offset"]
        )
        return materialise(
            valid_df.unionByName(
                read_splits(semi_join_ids(files, overrun_files, "file"))
            ),
            **gap_metrics,
        )


@dataclass(frozen=True)
class ArchiveScanResult:
    """The valid ``records`` in a folder of archives, and its corrupt ``gaps`` as ``file, offset, length, reason``."""

    records: DataFrame
    gaps: DataFrame


def read_archives(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> ArchiveScanResult:
    """Recursively read the ``.warc`` and ``.warc.gz`` files in ``folder``, recovering every valid record.

    Gzip checksums, headers, lengths and block digests are validated. Only corrupt records or gzip members are
    skipped: their byte ranges are listed in ``gaps`` and summarised in a warning. Large files are read in parallel
    in splits of ``split_bytes``, which does not affect the result.

    ``payload_digest`` and ``payload_bytes`` are computed from the payload. Revisit records have no payload, so
    their header values are used. If ``payloads`` is false, the ``payload`` column is omitted. A folder with no
    archives returns no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = filesystem.load(spark, reader, folder).select(
        "_metadata.file_path", F.lit(0).cast("long"), "length"
    )
    stored = _scan_archives(files.toDF("file", "start", "end"), payloads, split_bytes)
    if stored.metrics["gaps"]:
        log.warning(
            "quarantined %d bytes in %d gaps of %s",
            stored.metrics["lost"],
            stored.metrics["gaps"],
            folder,
        )
    return ArchiveScanResult(
        stored.frame.where(F.isnull("reason")).drop("overruns", "reason"),
        stored.frame.where(F.isnotnull("reason")).select(
            "file", "offset", "length", "reason"
        ),
    )
