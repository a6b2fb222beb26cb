import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from factorloom.llm.jobs import archive_pages
from factorloom.llm.warc import read_warc, resolve_revisits, write_warc
from factorloom.llm.warc_format import ArchiveReader, encode_record
from tests.helpers import make_dataframe, collect_rows
from tests.llm.corpora import make_prose, read_sample_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(record_id, block, level=6):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return encode_record(fields, block, level)


def read_in_ranges(data, split_bytes):
    starts = range(0, len(data), split_bytes)
    records = [
        x
        for start in starts
        for _, x in ArchiveReader(pa.BufferReader(data)).records(
            start, start + split_bytes
        )
    ]
    return [record and record.fields["warc-record-id"] for record in records]


@pytest.mark.parametrize("split_bytes", [1, 2, 97, 10_000])
def test_each_record_is_read_exactly_once_for_any_split_size(split_bytes):
    # With compression disabled, the scanner sees the gzip magic bytes, gzip file and nested archive in these payloads.
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"WARC/1.1\r\n"),
        make_gzip_member("inner", b"x") * 3,
        b"plain",
    ]
    data = b"".join(
        make_gzip_member(str(i), block, level=0) for i, block in enumerate(blocks)
    )
    assert read_in_ranges(data, split_bytes) == ["0", "1", "2", "3", "4"]


@pytest.mark.parametrize("split_bytes", [5_000, 70_000, 10**7])
def test_handles_large_nested_archives_and_corrupt_records_for_any_split_size(
    split_bytes,
):
    random_bytes = random.Random(0).randbytes
    nested = b"".join(make_gzip_member("inner", random_bytes(3000)) for _ in range(60))
    members = [
        make_gzip_member(str(i), nested if i == 3 else random_bytes(9000), level=0)
        for i in range(40)
    ]
    # Simulate corruption: drop bytes from the middle of one record and truncate the last record.
    members[20], members[39] = members[20][:100] + members[20][200:], members[39][:-5]
    expected = [None if i in (20, 39) else str(i) for i in range(40)]
    assert read_in_ranges(b"".join(members), split_bytes) == expected


def test_single_member_gzip_file_is_read_by_first_split():
    data = gzip.compress(
        gzip.decompress(make_gzip_member("a", b"1") + make_gzip_member("b", b"2"))
    )
    assert read_in_ranges(data, 10) == ["a", "b"]


def test_edge_case_pages_round_trip(spark, tmp_path, either_plan):
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    html_by_id = {
        9: None,
        3: "",
        5: "<p>é😀\x00</p>",
        6: framing,
        7: make_prose(1, 200_000),
    }
    html_by_id |= dict.fromkeys(range(10, 30), "same")
    rows = [
        (key, [None, "http://example.com/a b\r\nX: é"][key % 2], html)
        for key, html in html_by_id.items()
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, [*rows, rows[2], (None, None, "lost")], PAGES_SCHEMA)
    )
    output_dir = tmp_path / "with space"
    archives = write_warc(pages_df, str(output_dir)).collect()
    assert sum(archive.n_records for archive in archives) == len(html_by_id)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.glob("*.warc.gz")
    )

    records = resolve_revisits(
        read_warc(spark, str(output_dir), split_bytes=50_000)
    ).collect()
    assert len(records) == len(html_by_id)
    actual = {int(record.headers["warc-page-id"]): record for record in records}
    assert {key: record.payload for key, record in actual.items()} == {
        k: (x or "").encode() for k, x in html_by_id.items()
    }
    assert {
        key for key, record in actual.items() if record.record_type == "response"
    } == {3, 5, 6, 7, 10}
    assert (actual[9].refers_to, actual[29].refers_to) == (
        actual[3].record_id,
        actual[10].record_id,
    )
    assert (actual[5].url, actual[6].url) == (
        "http://example.com/a%20b%0D%0AX:%20%C3%A9",
        "urn:page:6",
    )


def test_write_warc_skips_dedup_for_small_payloads_and_refuses_to_overwrite(
    spark, tmp_path
):
    pages_df = make_dataframe(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    record_types_df = read_warc(spark, str(tmp_path)).selectExpr(
        "headers['warc-page-id'] AS page", "record_type"
    )
    assert collect_rows(record_types_df) == [
        ("1", "response"),
        ("2", "response"),
        ("3", "response"),
        ("4", "revisit"),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_corrupt_record_raises_unless_report_damage_is_set(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member("a", b"1") + make_gzip_member("b", b"2")[:-3]
    )
    with pytest.raises(PythonException, match="damaged at byte"):
        read_warc(spark, str(tmp_path)).collect()
    records_df = read_warc(spark, str(tmp_path), report_damage=True)
    assert collect_rows(records_df.select("record_type")) == [
        ("damaged",),
        ("resource",),
    ]


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(
            make_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "new")
        ).collect()
        == []
    )
    assert resolve_revisits(read_warc(spark, str(tmp_path / "new"))).collect() == []


def test_job_reports_payload_metadata_for_every_page(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_sample_rows(sample_dir, "pages"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        type_and_ref = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert collect_rows(archive_pages(spark, sample_dir)) == expected
