"""Round-trip tests for ARC to WARC conversion. All captures, including the corrupt ones, are synthetic."""

import gzip
import io
import random

import pytest

from counterweight.llm.arc import CorruptRecord, read_arc
from counterweight.llm.archive_conversion import convert_arc, index_arc, list_archives
from counterweight.llm.warc import (
    digest,
    parse_warc,
    read_warc,
    resolve_revisits,
    serialize_warc_record,
)

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
RECORD_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\n\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n\xff\x00"
LARGE_PAYLOAD = bytes(range(256)) * 20_000


def make_record(version, url, date, block, content_type="text/html", length=None):
    v2_fields = " 200 c0ffee - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_archive(version, *captures):
    filedesc = (
        "filedesc://old.arc",
        "19960923142103",
        f"{version} 0 Test\nURL and so on\n".encode(),
        "text/plain",
    )
    return [make_record(version, *capture) for capture in (filedesc, *captures)]


def test_digest_of_empty_payload():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_filedesc_sets_version_of_subsequent_headers():
    capture = (
        "http://a.example/a b",
        "200102030405",
        RECORD_LIKE_PAYLOAD,
        "text/html; charset=x",
    )
    records = list(
        read_arc(
            io.BytesIO(b"".join(make_archive(1, capture) + make_archive(2, capture)))
        )
    )
    assert [(r.url, r.date, r.block) for r in records[1::2]] == [
        (capture[0], "2001-02-03T04:05:00Z", RECORD_LIKE_PAYLOAD)
    ] * 2
    assert [
        (r.fields["content_type"], r.fields.get("checksum")) for r in records[1::2]
    ] == [
        (capture[3], None),
        (capture[3], "c0ffee"),
    ]


def test_reader_continues_after_corrupt_records():
    valid = ("http://a.example/", "20010203040506", b"good")
    url = "http://b.example/"
    invalid = [
        (url, valid[1], b"longer", "x/y", 2),
        (url, valid[1], b"shorter", "x/y", 10**15),
        (url, "20011399000000", b""),
    ]
    parts = make_archive(
        1, *(capture for corrupt in invalid for capture in (corrupt, valid))
    )
    records = list(
        read_arc(io.BytesIO(b"".join([*parts, b"junk\nmore junk\n", parts[-1]])))
    )[1:]
    assert [record.reason for record in records[::2]] == [
        "wrong length",
        "wrong length",
        "bad date",
        "bad header",
    ]
    assert [record.block for record in records[1::2]] == [b"good"] * 4
    assert records[1].offset == len(parts[0] + parts[1])
    assert list(read_arc(io.BytesIO(b"".join(make_archive(3, valid))))) == [
        CorruptRecord(0, "unknown version")
    ]
    truncated = gzip.GzipFile(
        fileobj=io.BytesIO(
            b"".join(map(gzip.compress, make_archive(1, valid, valid)))[:-30]
        )
    )
    assert [record[-1] for record in read_arc(truncated)][1:] == [
        b"good",
        "broken compression",
    ]


@pytest.mark.parametrize(
    ("old", "new", "opening"),
    [
        (b" 23\n", b" 24\n", "filedesc://old.arc"),
        (b"2 0 Test", b"? 0 Test", "filedesc://old.arc"),
        (b" 23\n", b" 5\n", "wrong length"),
        (b"19960923", b"1996-9-2", "bad header"),
    ],
)
def test_records_after_corrupt_filedesc_parse_with_correct_version(old, new, opening):
    capture = ("http://a.example/", "20010203040506", b"good")
    filedesc, v2_record = make_archive(2, capture)
    records = list(
        read_arc(
            io.BytesIO(
                b"".join(
                    [*make_archive(1, capture), filedesc.replace(old, new), v2_record]
                )
            )
        )
    )[2:]
    assert [record[1] for record in records] == [opening, capture[0]]
    assert (records[1].fields["content_type"], records[1].fields["checksum"]) == (
        "text/html",
        "c0ffee",
    )


def test_revisits_resolve_to_earliest_capture_of_payload(spark, tmp_path):
    rng = random.Random(0)
    first_url_by_payload = {}
    expected = []
    payloads = rng.choices(
        [b"", RECORD_LIKE_PAYLOAD, *(b"page %d" % n for n in range(30))],
        [5, 20, *[1] * 30],
        k=120,
    )
    captures = [
        (f"http://a.example/{n}", f"{1900 + n}0101000000", HTTP_HEADERS + body)
        for n, body in enumerate(payloads)
    ]
    for part in range(3):
        (tmp_path / f"{part}.arc").write_bytes(
            b"".join(make_archive(1 + part % 2, *captures[part::3][::-1]))
        )
    for (url, *_), payload in zip(captures, payloads):
        original_url = first_url_by_payload.setdefault(payload, url)
        type_and_ref = (
            ("response", None) if original_url == url else ("revisit", original_url)
        )
        expected.append(
            (url, len(payload), digest(payload).removeprefix("sha1:"), *type_and_ref)
        )
    records_df = read_warc(
        convert_arc(list_archives(spark, f"{tmp_path}/*.arc"), f"{tmp_path}/warc")
    )
    assert sorted(
        resolve_revisits(records_df.selectExpr("*", "1 AS salt")).collect()
    ) == sorted(expected)
    unresolved_df = resolve_revisits(records_df.filter("record_type = 'revisit'"))
    assert {(row.payload_bytes, row.refers_to) for row in unresolved_df.collect()} == {
        (None, None)
    }
    assert resolve_revisits(records_df.limit(0)).isEmpty()


def test_parse_warc_raises_on_digest_mismatch():
    serialized = gzip.decompress(
        serialize_warc_record({"WARC-Type": "resource"}, b"payload", 1)
    )
    with pytest.raises(ValueError, match="digest"):
        list(parse_warc(io.BytesIO(serialized.replace(b"payload", b"pAyload"))))


def test_conversion_deduplicates_payloads_without_data_loss(spark, tmp_path):
    source = tmp_path / "old files"
    target = tmp_path / "warc"
    source.mkdir()
    v1_archive = make_archive(
        1,
        ("http://a.example/late", "20050101000000", HTTP_HEADERS + RECORD_LIKE_PAYLOAD),
        *[("http://a.example/é x", "20020101000000", HTTP_HEADERS)] * 2,
        ("ftp://a.example/big", "20020101000000", LARGE_PAYLOAD, "no-type"),
    )
    v2_archive = make_archive(
        2,
        (
            "http://b.example/early",
            "20010101000000",
            HTTP_HEADERS + RECORD_LIKE_PAYLOAD,
        ),
    )
    (source / "first.arc").write_bytes(b"".join(v1_archive) + b"junk\n")
    (source / "second.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_archive)))
    (source / "empty.arc.gz").write_bytes(gzip.compress(b""))
    files_df = list_archives(spark, str(source))
    edge_case_files_df = (
        files_df.union(files_df)
        .union(spark.sql("SELECT NULL"))
        .selectExpr("*", "1 AS offset")
    )
    manifest_df = convert_arc(edge_case_files_df, str(target))
    assert sorted(tuple(row[2:]) for row in manifest_df.collect()) == [
        (0, 0, 0),
        (2, 0, 0),
        (5, 2, 1),
    ]

    rows = read_warc(manifest_df).collect()
    uri_by_id = {row.record_id: row.target_uri for row in rows}
    assert len(uri_by_id) == len(rows) == 7
    assert {
        (r.record_type, r.target_uri, bytes(r.payload), uri_by_id.get(r.refers_to))
        for r in rows
        if r.target_uri
    } == {
        ("response", "http://b.example/early", RECORD_LIKE_PAYLOAD, None),
        ("revisit", "http://a.example/late", b"", "http://b.example/early"),
        ("response", "http://a.example/%C3%A9%20x", b"", None),
        ("revisit", "http://a.example/%C3%A9%20x", b"", "http://a.example/%C3%A9%20x"),
        ("resource", "ftp://a.example/big", LARGE_PAYLOAD, None),
    }
    revisit = next(row for row in rows if row.date == "2005-01-01T00:00:00Z")
    assert (revisit.payload_digest, revisit.http_headers.encode("latin-1")) == (
        digest(RECORD_LIKE_PAYLOAD),
        HTTP_HEADERS,
    )
    assert [
        row.damage for row in index_arc(files_df).filter("damage IS NOT NULL").collect()
    ] == ["bad header"]

    first_run_output = {path: path.read_bytes() for path in target.iterdir()}
    convert_arc(files_df, str(target))
    assert {path: path.read_bytes() for path in target.iterdir()} == first_run_output
    min_size_manifest_df = convert_arc(
        files_df, str(tmp_path / "whole"), min_revisit_bytes=1
    )
    assert sum(row.n_revisits for row in min_size_manifest_df.collect()) == 1
    assert convert_arc(files_df.limit(0), str(tmp_path / "none")).count() == 0
