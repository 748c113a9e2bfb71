"""Tests for ARC to WARC conversion. All captures, addresses and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PythonException

from sliceload.llm.archive_formats import MalformedArchive, as_warc, read_arc, read_warc
from sliceload.llm.web_archives import convert_arc_to_warc, read_warc_records
from tests.support import to_multiset, frame

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
RECORD_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nhttp://x.example/ 1.1.1.1 20010101000000 text/html 5\n\xff\0\n"


def build_arc_records(version, *captures):
    v2_fields = " 301 abc http://moved.example/ 0 a.arc" if version == 2 else ""
    version_block = (
        "filedesc://a.arc",
        "19960923142103",
        f"{version} 0 Test\nURL IP-address\n".encode(),
    )
    return [
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in (version_block, *captures)
    ]


def stream(data):
    return io.BufferedReader(io.BytesIO(data))


def converted(data):
    warc = b"".join(map(as_warc, read_arc(stream(data), "a.arc")))
    return list(read_warc(stream(warc), "a.warc"))


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_conversion_sets_warc_type_date_record_id_and_digests(version, pack):
    captures = [
        (
            "http://a.example/with space",
            "20010203040506",
            HTTP_HEADER + RECORD_LIKE_PAYLOAD,
        ),
        ("dns:a.example", "200102030405", b""),
    ]
    data = b"".join(map(pack, build_arc_records(version, *captures, captures[1])))
    (warcinfo, _), (response, block), (dns, _), (duplicate_dns, _) = records = (
        converted(data)
    )
    assert [f["warc-type"] for f in (warcinfo, response, dns)] == [
        "warcinfo",
        "response",
        "resource",
    ]
    assert block == HTTP_HEADER + RECORD_LIKE_PAYLOAD
    assert response["warc-target-uri"] == "http://a.example/with%20space"
    assert response["warc-ip-address"] == "192.0.2.1"
    assert response["warc-date"] == "2001-02-03T04:05:06Z"
    assert dns["warc-date"] == "2001-02-03T04:05:00Z"
    assert response["warc-payload-digest"] == f"sha1:{digest(RECORD_LIKE_PAYLOAD)}"
    assert response["warc-block-digest"] == f"sha1:{digest(block)}"
    assert response.get("arc-location") == (
        "http://moved.example/" if version == 2 else None
    )
    assert dns["warc-record-id"] != duplicate_dns["warc-record-id"]
    assert converted(data) == records


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"1 0 Test", b"3 0 Test", "version block"),
        (b"1 0 Test", b"2 0 Test", "header line of version 2"),
        (b"html 4\n", b"html 99\n", "ends 94 bytes early"),
        (b"html 4\n", b"html 1\n", "longer than declared"),
        (b"html 4\n", b"html -4\n", "no length"),
        (b"20010203", b"20011303", "record 1"),
    ],
)
def test_malformed_file_raises_error_with_file_name(old, new, complaint):
    data = b"".join(
        build_arc_records(1, ("ftp://a.example/", "20010203040506", b"text"))
    )
    with pytest.raises(MalformedArchive, match=f"a.arc.*{complaint}"):
        converted(data.replace(old, new))


def test_converts_concatenated_v1_and_v2_files():
    capture = ("http://a.example/", "20010203040506", HTTP_HEADER + RECORD_LIKE_PAYLOAD)
    records = converted(
        b"".join(
            record
            for version in (1, 2, 1)
            for record in build_arc_records(version, capture)
        )
    )
    assert [fields["warc-type"] for fields, _ in records] == [
        "warcinfo",
        "response",
    ] * 3
    assert [fields.get("arc-status") for fields, _ in records[1::2]] == [
        None,
        "301",
        None,
    ]
    assert {block for _, block in records[1::2]} == {HTTP_HEADER + RECORD_LIKE_PAYLOAD}


def test_truncated_or_bit_flipped_gzip_never_yields_corrupt_records():
    captures = [
        (f"http://{i}", "20010203040506", HTTP_HEADER + RECORD_LIKE_PAYLOAD * i)
        for i in range(3)
    ]
    members = [gzip.compress(record, 0) for record in build_arc_records(1, *captures)]
    data = b"".join(members)
    expected = list(read_arc(stream(data), "a.arc"))
    for offset in range(len(data) - len(members[-1]) + 1, len(data)):
        for corrupted in (
            data[:offset],
            data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :],
        ):
            actual = []
            try:
                actual.extend(read_arc(stream(corrupted), "a.arc"))
            except MalformedArchive as error:
                assert "a.arc" in str(error)
                assert actual in (expected[:2], expected[:3])
            else:
                assert actual == expected


def test_salvage_converts_records_before_corruption_and_reports_error(spark, tmp_path):
    captures = [
        (f"http://{i}", f"2001010100000{i}", HTTP_HEADER + b"page %d" % i)
        for i in range(3)
    ]
    data = b"".join(build_arc_records(1, *captures))
    for subdir, content in (("cut", data[:-4]), ("whole", data)):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "a.arc").write_bytes(content)
    files_df = frame(
        spark, [(str(path),) for path in tmp_path.glob("*/a.arc")], "path string"
    )
    with pytest.raises(PythonException, match="cut/a.arc, record 3"):
        convert_arc_to_warc(files_df, str(tmp_path / "strict"))

    manifest = convert_arc_to_warc(files_df, str(tmp_path / "salvaged"), salvage=True)
    truncated, intact = (
        manifest.orderBy("arc_path")
        .select("n_records", "n_revisits", "damage")
        .collect()
    )
    assert truncated == (
        3,
        0,
        f"{tmp_path}/cut/a.arc, record 3: the file ends 3 bytes early",
    )
    assert intact == (4, 2, None)
    records = read_warc_records(manifest).collect()
    assert len({row.record_id for row in records}) == 7
    stored_payloads = sorted(
        row.payload for row in records if row.record_type == "response"
    )
    assert stored_payloads == [b"page 0", b"page 1", b"page 2"]


def test_modified_warc_block_fails_digest_check():
    (record,) = read_arc(stream(b"".join(build_arc_records(1))), "a.arc")
    with pytest.raises(MalformedArchive, match="digest"):
        list(read_warc(stream(as_warc(record).replace(b"Test", b"Tost")), "a.warc"))


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_deduplicates_payloads_across_files_as_revisits_of_earliest_capture(
    spark, tmp_path, tiny_lanes, min_bytes
):
    payloads = [
        RECORD_LIKE_PAYLOAD,
        b"",
        b"long " * 600_000,
        b"",
        *[RECORD_LIKE_PAYLOAD] * 56,
    ]
    captures = [
        (f"http://{i}", f"200101010000{i:02d}", HTTP_HEADER + p)
        for i, p in enumerate(payloads)
    ]
    old_path = tmp_path / "old one.arc"
    new_path = tmp_path / "new.arc.gz"
    old_path.write_bytes(b"".join(build_arc_records(1, *captures[30::-1])))
    new_path.write_bytes(
        b"".join(map(gzip.compress, build_arc_records(2, *captures[31:])))
    )
    paths = [(path and str(path), 0) for path in (old_path, new_path, old_path, None)]
    files_df = frame(spark, paths, "path string, record_no int")
    manifest = convert_arc_to_warc(files_df, str(tmp_path / "warc files"), min_bytes)

    records = {
        row.record_id: row
        for row in read_warc_records(manifest).where("url <> ''").collect()
    }
    actual = [
        (
            row.url,
            row.record_type,
            row.payload_digest,
            records[row.refers_to or record_id].url,
        )
        for record_id, row in records.items()
    ]
    original_indices = [
        payloads.index(p) if len(p) >= min_bytes else i for i, p in enumerate(payloads)
    ]
    assert to_multiset(actual) == to_multiset(
        (
            f"http://{i}",
            "response" if i == j else "revisit",
            digest(payloads[i]),
            f"http://{j}",
        )
        for i, j in enumerate(original_indices)
    )
    stored_payloads = {row.url: row.payload for row in records.values() if row.payload}
    assert stored_payloads == {"http://0": RECORD_LIKE_PAYLOAD, "http://2": payloads[2]}
    assert sum(row.n_records for row in manifest.collect()) == 62


def test_empty_input_writes_empty_manifest_and_rejects_overwrite(spark, tmp_path):
    files_df = frame(spark, [], "path string")
    assert (
        read_warc_records(convert_arc_to_warc(files_df, str(tmp_path))).collect() == []
    )
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(files_df, str(tmp_path))
