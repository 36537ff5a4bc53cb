"""Tests for reading, converting and replaying archived files. All malformed files are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    frame,
    collect_sorted_rows,
    settings,
    write_tables,
)
from wayfeed.catalog import GROUPS
from wayfeed.plans.archive import (
    archive_backfill,
    extract_archive_records,
    reconcile_mirrors,
    create_missing_csv_mirrors,
)
from wayfeed.plans.landing_folder import landing_folder_load
from wayfeed.sources.archive import parse_csv_files, read_archive
from wayfeed.sources.table import Table


def files(spark, contents_by_path):
    return frame(
        spark,
        "archive_files",
        [
            {"file_path": path, "file_text": text}
            for path, text in contents_by_path.items()
        ],
    )


def test_csv_parsing_follows_bulk_loader_rules(spark, out_dir):
    contents_by_path = {
        "good.csv": 'any "header,\nat all"\r\nA,"",, x ,"a ""b"",\r\nc\\",,,,\r\n',
        "empty.csv": "",
        "open.csv": 'header\nA,,,,,,,,"\n',
        "wide.csv": "header\nA,,,,,,,,\nB,,,,,,,,,\n",
        "blank_line.csv": "header\n\nA,,,,,,,,\n",
    }
    records_df = extract_archive_records(
        parse_csv_files(files(spark, contents_by_path)), out_dir
    )
    assert collect_sorted_rows(
        records_df, "category", "severity", "location", "comments"
    ) == [("", None, " x ", 'a "b",\r\nc\\')]
    assert collect_sorted_rows(Table(spark, f"{out_dir}/rejected_files").read()) == [
        ("blank_line.csv", "wrong_field_count"),
        ("open.csv", "open_quote"),
        ("wide.csv", "wrong_field_count"),
    ]


def test_csv_mirrors_are_written_to_disk_and_match_sources(spark, tmp_path):
    sources_df = files(
        spark,
        {
            "json/área 1/a.jsonl": '{"id":"A","comments":"x,\\"y\\"\\r\\n\\u00e9 "}\n\n{"id":"B"}'
        },
    )
    out_dir = tmp_path / "with space"
    for _ in range(2):
        create_missing_csv_mirrors(sources_df, str(out_dir))
    assert list(out_dir.rglob("*.csv")) == [out_dir / "mirror/csv/área 1/a.csv"]
    mirrors_df = read_archive(spark, str(out_dir / "mirror"))
    assert collect_sorted_rows(reconcile_mirrors(sources_df.union(mirrors_df))) == [
        ("área 1/a", "equal", 2, 2, 0, 0)
    ]


def test_conversion_rerun_overwrites_only_its_own_table(spark, tmp_path):
    unrelated_file = tmp_path / "csv" / "a.csv"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not ours")
    for text in ("{}", "{}\n{}"):
        converted_df = create_missing_csv_mirrors(
            files(spark, {"json/a.jsonl": text}), str(tmp_path)
        )
    assert collect_sorted_rows(converted_df, "csv_path", "records") == [
        ("csv/a.csv", 2)
    ]
    assert unrelated_file.read_text() == "not ours"


def test_conversion_prevents_path_traversal(spark, tmp_path, out_dir):
    sources_df = files(
        spark, {"json/../../../up.jsonl": "{}", f"{tmp_path}/absolute.jsonl": "{}"}
    )
    assert create_missing_csv_mirrors(sources_df, out_dir).count() == 2
    assert not list(Path(tmp_path).rglob("*.csv"))


def write_files(base_dir, contents_by_path):
    for path, text in contents_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(text.encode())
    return str(base_dir)


@pytest.mark.parametrize(
    "job", [job for job in GROUPS["Archive"] if job is not landing_folder_load]
)
def test_directory_and_table_inputs_return_same_rows(
    spark, awkward_data, tmp_path, job
):
    rows = pq.read_table(f"{awkward_data}/archive_files.parquet").to_pylist()
    writable_rows = [row for row in rows if "/../" not in row["file_path"]]
    archive_dir = write_files(
        tmp_path / "files",
        {row["file_path"]: row["file_text"] for row in writable_rows},
    )
    empty_data_dir = write_tables(tmp_path / "none")
    populated_data_dir = write_tables(tmp_path / "all", archive_files=writable_rows)
    assert_matches_sql(
        job(spark, empty_data_dir, archive_dir=archive_dir),
        job.__name__,
        populated_data_dir,
    )


def test_empty_files_are_read_at_any_depth(spark, tmp_path):
    contents_by_path = {
        "a.csv": "",
        "csv/b.csv": "",
        "csv/c.csv": "x",
        "1/2/3/4/5 é/d.csv": "",
    }
    archive_dir = write_files(
        tmp_path, {**contents_by_path, "_SUCCESS": "", "csv/.hidden/e.csv": ""}
    )
    assert (
        dict(collect_sorted_rows(read_archive(spark, archive_dir))) == contents_by_path
    )


def test_reports_malformed_files_even_if_mirrored_and_rejects_unmanaged_mirror_dir(
    spark, tmp_path, out_dir
):
    sources_df = files(
        spark, {"json/a.jsonl": "{", "csv/a.csv": "", "json/b.jsonl": "{}"}
    )
    create_missing_csv_mirrors(sources_df, out_dir)
    assert collect_sorted_rows(
        Table(spark, f"{out_dir}/rejected_files").read(), "file_path"
    ) == [("json/a.jsonl",)]
    with pytest.raises(FileExistsError):
        create_missing_csv_mirrors(
            sources_df,
            write_files(tmp_path / "theirs", {"mirror/csv/b.csv": "not ours"}),
        )


def test_incremental_load_reads_only_new_files(spark, tmp_path, out_dir):
    old_path = "csv/p_20260302_000000.csv"
    new_path = "csv/é 100% p_20260303_000000.csv"
    landing_dir = write_files(
        tmp_path / "landing", {old_path: f"header\nA,,,,{'long ' * 100},,,,\n"}
    )
    landing_folder_load(spark, landing_dir, out_dir)
    write_files(tmp_path / "landing", {new_path: "header\nB,,,,,,,,\n"})
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        assert collect_sorted_rows(
            landing_folder_load(spark, landing_dir, out_dir), "id", "file_path"
        ) == [("A", old_path), ("B", new_path)]
