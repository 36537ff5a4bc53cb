"""Tests for ZIP directory parsing and web archive round trips. All pages and corrupt files are synthetic."""

import gzip
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from wayfeed.llm import jobs, jobs_sql, wacz, warc
from wayfeed.llm.zip_directory import (
    CorruptArchiveError,
    data_offset,
    read_directory,
    read_member,
)

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
MEMBERS = {"a.txt": b"plain", "é/b.bin": b"PK\x05\x06" * 500, "empty": b""}


def make_zip(members, method=zipfile.ZIP_STORED, comment=b""):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(
                name,
                data,
                zipfile.ZIP_STORED if name.startswith("archive/") else method,
            )
    return content.getvalue()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("zip64_from", [1 << 31, 30, 2])
def test_read_directory_locates_every_member(monkeypatch, method, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    content = make_zip(
        MEMBERS, method, comment=b"PK\x05\x06 a comment that looks like an end record"
    )
    assert (b"PK\x06\x06" in content) == (zip64_from < 1000)
    file = pa.BufferReader(content)
    assert {
        name: b"".join(read_member(file, member))
        for name, member in read_directory(file).items()
    } == MEMBERS


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    path = tmp_path / "sparse.zip"
    with path.open("wb") as out:
        out.seek(5 << 30)
        with zipfile.ZipFile(out, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(path)) as file:
        member = read_directory(file)["far"]
        assert data_offset(file, member) > 5 << 30
        assert list(read_member(file, member)) == [b"away"]


@pytest.mark.parametrize(
    "content", [b"", b"PK", make_zip(MEMBERS)[:-3], make_zip(MEMBERS)[40:]]
)
def test_corrupt_zip_file_raises(content):
    with pytest.raises(CorruptArchiveError):
        read_directory(pa.BufferReader(content))


def test_pages_round_trip_losslessly_through_valid_zip_files(spark, tmp_path):
    payloads = [
        "é😀",
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "long " * 600_000,
        *map(str, range(20)),
    ]
    rows = [
        (page_id, f"https://example.org/{page_id} x\r\nForged: 1", html)
        for page_id, html in enumerate(payloads)
    ]
    out_dir = f"{tmp_path}/with space"
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA)
    ).coalesce(2)
    wacz.write_packages(pages_df, out_dir, records_per_package=5)
    for package in Path(out_dir).glob("*.wacz"):
        with zipfile.ZipFile(package) as archive:
            assert archive.testzip() is None
            assert len(archive.read("indexes/index.cdxj").splitlines()) <= 5
    Path(out_dir, "left by a lost task.wacz").write_bytes(b"half")

    index_df = wacz.read_index(wacz.find_packages(spark, out_dir))
    assert collect_sorted_rows(wacz.read_records(index_df), "page_id", "payload") == [
        (n, html.encode()) for n, _, html in rows
    ]
    filtered_df = wacz.read_records(index_df.where("url LIKE '%/7!%20x%' ESCAPE '!'"))
    assert collect_sorted_rows(filtered_df, "url") == [
        ("https://example.org/7%20x%0D%0AForged:%201",)
    ]


def test_duplicate_payloads_become_revisits_of_min_page_id(
    spark, tmp_path, nothing_is_small
):
    rows = [
        (9, None, None),
        (4, "", ""),
        (5, "u", "one"),
        *((page_id, "u", "hot") for page_id in range(300, 99, -1)),
    ]
    spark.createDataFrame(rows, PAGES_SCHEMA).toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    result = jobs.web_archive_round_trip(spark, str(tmp_path))
    assert collect_sorted_rows(
        result.where("page_id IN (4, 9, 100, 300)").drop("payload_digest")
    ) == [
        (4, 0, "response", None),
        (9, 0, "revisit", 4),
        (100, 3, "response", None),
        (300, 3, "revisit", 100),
    ]
    assert_same_rows(
        result.toArrow(), run_corpus_sql(jobs_sql.WEB_ARCHIVE_ROUND_TRIP_SQL, tmp_path)
    )


def test_resolves_revisit_payload_by_record_id_or_digest(spark):
    rows = [
        (1, "response", "<1>", None, "sha1:A", b"a"),
        (2, "response", "<2>", None, "sha1:A", b"a"),
        (3, "revisit", "<3>", "<2>", "sha1:A", b""),
        (4, "revisit", "<4>", None, "sha1:A", b""),
        (5, "revisit", "<5>", "<lost>", "sha1:B", b""),
        (6, None, None, None, None, b"other"),
    ]
    columns = [
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "payload_digest",
        "payload",
    ]
    records_df = spark.createDataFrame([*rows, rows[1]], columns).selectExpr(
        "*", "'extra' AS refers_to", "0 AS _key"
    )
    assert collect_sorted_rows(
        wacz.resolve_revisits(records_df), "page_id", "refers_to", "payload"
    ) == [
        (1, None, b"a"),
        *[(2, None, b"a")] * 2,
        (3, 2, b"a"),
        (4, 1, b"a"),
        (5, None, None),
        (6, None, b"other"),
    ]
    assert wacz.resolve_revisits(records_df.where("page_id > 6")).collect() == []


def test_handles_ties_null_ids_small_payloads_and_empty_input(spark, tmp_path):
    def get_record_types(rows, dir_name):
        packages = wacz.write_packages(
            spark.createDataFrame(rows, PAGES_SCHEMA),
            f"{tmp_path}/{dir_name}",
            min_revisit_bytes=2,
        )
        return collect_sorted_rows(
            wacz.read_records(wacz.read_index(packages)), "page_id", "record_type"
        )

    rows = [
        (1, "u", "same"),
        (1, "u", "same"),
        (None, "u", "same"),
        (2, "u", "s"),
        (3, "u", "s"),
    ]
    assert get_record_types(rows, "ties") == [
        (None, "revisit"),
        *((page_id, "response") for page_id in (1, 1, 2, 3)),
    ]
    assert get_record_types([], "none") == []


def test_reads_third_party_package_and_detects_digest_mismatch(spark, tmp_path):
    def write_and_read(dir_name, digest):
        record = warc.format_record(
            {"WARC-Type": "response", "WARC-Payload-Digest": digest}, b"hello"
        )
        uncompressed = gzip.decompress(record)
        entries = [
            {
                "url": "a",
                "filename": "one.warc.gz",
                "offset": "3",
                "length": str(len(record)),
            },
            {
                "url": "b",
                "filename": "two.warc",
                "offset": 0,
                "length": len(uncompressed),
            },
        ]
        blocks = [
            gzip.compress(f"key 2026 {json.dumps(entry)}\n".encode())
            for entry in entries
        ]
        members = {
            "archive/one.warc.gz": b"..." + record,
            "archive/two.warc": uncompressed,
        }
        Path(tmp_path, dir_name).mkdir()
        content = make_zip(
            {**members, "indexes/index.cdx.gz": b"".join(blocks)}, zipfile.ZIP_DEFLATED
        )
        Path(tmp_path, dir_name, "crawl.wacz").write_bytes(content)
        return collect_sorted_rows(
            wacz.read_records(
                wacz.read_index(wacz.find_packages(spark, f"{tmp_path}/{dir_name}"))
            ),
            "payload",
        )

    assert write_and_read("so und", warc.payload_digest(b"hello")) == [(b"hello",)] * 2
    with pytest.raises(
        PythonException, match=r"crawl\.wacz.*does not match its digest"
    ):
        write_and_read("damaged", warc.payload_digest(b"other"))
