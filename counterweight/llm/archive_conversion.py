"""Convert legacy ARC files to WARC, deduplicating payloads.

The first pass indexes the files, and an aggregation over the index selects the original record for each payload. The
second pass rewrites each file with duplicates as revisit records. Payloads are streamed and never shuffled. The unit
of work is a file, which crawlers roll over at about 100 MB, so frequent hosts or payloads do not cause skew.
"""

import hashlib
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from counterweight.functions.sql import exprs
from counterweight.llm.arc import ArcRecord, CorruptRecord, read_arc
from counterweight.llm.batches import rows_to_batches
from counterweight.llm.storage import new_file, open_unzipped
from counterweight.llm.tables import stage_lookup_table
from counterweight.llm.warc import (
    REVISIT_PROFILE,
    repartition_by_file,
    digest,
    serialize_warc_record,
)
from counterweight.operators.relational import spread
from counterweight.sources.scratch import stage

_STRING_COLUMNS = (
    "record_id",
    "record_type",
    "target_uri",
    "date",
    "http_headers",
    "payload_digest",
)
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "damage": pa.string(),
        "payload_bytes": pa.int64(),
    }
    | dict.fromkeys(_STRING_COLUMNS, pa.string())
)
_MANIFEST_SCHEMA = pa.schema(
    dict.fromkeys(("arc_path", "path"), pa.string())
    | dict.fromkeys(("n_records", "n_revisits", "n_damaged"), pa.int64())
)
# ARC version 2 header fields with no WARC equivalent, mapped to the extension headers that preserve them.
_EXTENSION_HEADERS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_INVALID_URI_CHARS = re.compile(r"[^\x21-\x7E]+")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of every file in a folder or glob pattern without opening any file."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"
    )


def _record_id(path: str, record: ArcRecord) -> str:
    """Return a record id that is stable across retries and unique per file and offset."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}')}>"


def _record_type(record: ArcRecord) -> str:
    if record.url.startswith("filedesc:"):
        return "warcinfo"
    return "response" if record.is_http or record.url.startswith("dns:") else "resource"


def _target_uri(record: ArcRecord) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), record.url)


def index_arc(files: DataFrame) -> DataFrame:
    """Return one row of WARC metadata per record of the files in ``path``. Corrupt ranges get a ``damage`` reason."""

    def generate_index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_unzipped(path) as stream:
                for record in read_arc(stream):
                    if isinstance(record, CorruptRecord):
                        yield path, *record, None, *[None] * len(_STRING_COLUMNS)
                        continue
                    payload_start = record.payload_start
                    headers, payload = (
                        record.block[:payload_start].decode("latin-1"),
                        record.block[payload_start:],
                    )
                    metadata = (
                        _record_id(path, record),
                        _record_type(record),
                        _target_uri(record),
                        record.date,
                    )
                    yield path, record.offset, None, len(
                        payload
                    ), *metadata, headers, digest(payload)

    return repartition_by_file(files).mapInArrow(
        lambda batches: rows_to_batches(generate_index_rows(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def convert_arc(
    files: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    precedence: str = "date",
    gzip_level: int = 1,
) -> DataFrame:
    """Write a gzipped WARC file to ``folder`` for each ARC file (version 1 or 2) in the ``path`` column.

    Returns one row per file with its ``arc_path``, the new ``path``, ``n_records``, ``n_revisits`` and ``n_damaged``;
    use ``index_arc`` to locate corrupt records. Files are written atomically and are byte-identical across retries.
    Null and duplicate paths are skipped, an empty file produces an empty archive, and empty input returns no rows.
    Records are never truncated, and other columns are ignored.

    Args:
        min_revisit_bytes: Responses with a smaller payload are always stored in full.
        precedence: SQL sort expression over the ``index_arc`` columns. Among responses with identical payloads, the
            lowest value is the original. Nulls sort first, and ties are broken by file and offset.
    """
    index = stage(
        index_arc(files)
        .where(f"record_type = 'response' AND payload_bytes >= {min_revisit_bytes}")
        .selectExpr(
            "payload_digest",
            f"struct({precedence} AS rank, path, offset, record_id, target_uri, date) AS own",
        )
    )
    duplicate_payloads = (
        index.groupBy("payload_digest")
        .agg(*exprs("min(own) AS original", "count(*) AS n"))
        .where("n > 1")
    )
    revisits = index.join(
        stage_lookup_table(duplicate_payloads), "payload_digest"
    ).where("own.record_id != original.record_id")
    work_items = revisits.select(
        "own.path",
        "own.offset",
        "original.record_id",
        "original.target_uri",
        "original.date",
    )
    work_items = (
        repartition_by_file(files)
        .selectExpr("path", "-1L AS offset")
        .unionByName(work_items, allowMissingColumns=True)
    )

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_by_file = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
        )
        return rows_to_batches(
            (
                _convert_file(path, rows, folder, gzip_level)
                for path, rows in rows_by_file
            ),
            _MANIFEST_SCHEMA,
        )

    sorted_items = spread(work_items, "path").sortWithinPartitions("path", "offset")
    return stage(
        sorted_items.mapInArrow(convert_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def _convert_file(
    path: str, work_items: Iterator[dict], folder: str, gzip_level: int
) -> tuple:
    """Convert one file, merge-joining its records with its revisits. ``work_items`` must be sorted by offset."""
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(path))
    warc_name = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    revisits = (item for item in work_items if item["offset"] >= 0)
    counts = Counter()
    revisit = next(revisits, None)
    with open_unzipped(path) as stream, new_file(f"{folder}/{warc_name}") as output:
        for record in read_arc(stream):
            if isinstance(record, CorruptRecord):
                counts["damaged"] += 1
                continue
            fields, block = _warc_fields(path, warc_name, record), record.block
            if revisit and revisit["offset"] == record.offset:
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": revisit["record_id"],
                    "WARC-Refers-To-Target-URI": revisit["target_uri"],
                    "WARC-Refers-To-Date": revisit["date"],
                }
                block, revisit = block[: record.payload_start], next(revisits, None)
                counts["revisits"] += 1
            output.write(serialize_warc_record(fields, block, gzip_level))
            counts["records"] += 1
    return (
        path,
        f"{folder}/{warc_name}",
        counts["records"],
        counts["revisits"],
        counts["damaged"],
    )


def _warc_fields(path: str, warc_name: str, record: ArcRecord) -> dict[str, str | None]:
    populated_fields = {
        name: value
        for name, value in record.fields.items()
        if value not in ("-", "0", "0.0.0.0", "no-type")
    }
    content_type = populated_fields.get("content_type", "application/octet-stream")
    fields = {
        "WARC-Type": _record_type(record),
        "WARC-Record-ID": _record_id(path, record),
        "WARC-Date": record.date,
    }
    if fields["WARC-Type"] == "warcinfo":
        return fields | {"WARC-Filename": warc_name, "Content-Type": "text/plain"}
    return fields | {
        "WARC-Target-URI": _target_uri(record),
        "WARC-IP-Address": populated_fields.get("ip"),
        "WARC-Payload-Digest": digest(record.block[record.payload_start :]),
        "Content-Type": (
            "application/http; msgtype=response" if record.is_http else content_type
        ),
        **{
            header: populated_fields.get(name)
            for name, header in _EXTENSION_HEADERS.items()
        },
    }
