"""Writing and reading WARC 1.1 web archives (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from counterweight.llm.batches import rows_to_batches
from counterweight.llm.storage import open_unzipped
from counterweight.operators.relational import salted_join, spread
from counterweight.sources.scratch import stage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADERS = re.compile(rb".*?(?:\n\r?\n|\Z)", re.DOTALL)
# Output columns that map directly to WARC header fields.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["path", *_HEADER_BY_COLUMN, "http_headers"], pa.string()),
        "payload": pa.binary(),
    }
)


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest with the ``sha1:`` prefix used in web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def serialize_warc_record(
    fields: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member, so readers can seek to any record. Null fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        compression_level,
        wbits=31,
    )


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header (with lowercase names) and block. Raise ``ValueError`` if one is truncated or corrupt."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, not {line[:60]!r}")
        header, name = {}, None
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t" and name:
                header[name] += " " + header_line.strip()
            else:
                name, _, value = header_line.partition(":")
                header[name := name.lower()] = value.strip()
        length = int(header.get("content-length", -1))
        block = stream.read(max(length, 0))
        expected_digest = header.get("warc-block-digest", "")
        if (
            len(block) != length
            or re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
            and expected_digest != digest(block)
        ):
            raise ValueError(
                f"The record {header.get('warc-record-id')} doesn't match its length or digest"
            )
        yield header, block


def read_warc(files: DataFrame) -> DataFrame:
    """Read the files listed in ``path`` into one row per record: main header fields, ``http_headers`` and ``payload``.

    Files may be gzipped. Each is streamed by a single task; null and duplicate paths are skipped.
    """

    def read_records(path_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path in (
            path for batch in path_batches for path in batch["path"].to_pylist()
        ):
            with open_unzipped(path) as stream:
                for header, block in parse_warc(stream):
                    is_http = header.get("content-type", "").startswith(
                        "application/http"
                    )
                    offset = _HTTP_HEADERS.match(block).end() if is_http else 0
                    yield path, *map(header.get, _HEADER_BY_COLUMN.values()), block[
                        :offset
                    ].decode("latin-1"), block[offset:]

    return repartition_by_file(files).mapInArrow(
        lambda batches: rows_to_batches(
            read_records(batches), _RECORD_SCHEMA, lambda row: len(row[-1])
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(
    records: DataFrame, capture_id_expr: str = "target_uri"
) -> DataFrame:
    """Select the captures from ``read_warc`` output and resolve each revisit to the record that stores its payload.

    Each row has a ``capture_id`` (computed by the SQL expression ``capture_id_expr``), its ``record_type``, and the
    ``payload_bytes`` and unprefixed ``payload_digest`` of its full payload. For a revisit, ``refers_to`` is the original
    capture's ID; it and ``payload_bytes`` are null if the original isn't in ``records``. Duplicate records are preserved,
    and other columns are ignored. Payloads are never shuffled, and the join is salted to avoid skew when one original
    has many revisits.
    """
    captures = stage(
        records.where("record_type IN ('response', 'resource', 'revisit')").selectExpr(
            f"{capture_id_expr} AS capture_id",
            "bigint(length(payload)) AS payload_bytes",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
            "record_type",
            "IF(record_type = 'revisit', refers_to, record_id) AS stored_as",
        )
    )
    non_revisits = captures.where("record_type != 'revisit'")
    revisits = captures.where("record_type = 'revisit'")
    originals = non_revisits.selectExpr(
        "stored_as", "payload_bytes", "capture_id AS refers_to"
    ).dropDuplicates(["stored_as"])
    resolved = salted_join(
        revisits.drop("payload_bytes"), originals, ["stored_as"], "capture_id", "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop(
        "stored_as"
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Return the distinct non-null paths, repartitioned by ``path``."""
    return spread(files.select("path").dropna(), "path").distinct()
