"""Tests for versioned tables and their underlying file formats."""

import json
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.support import at, collect_sorted_rows
from wayfeed.operators.constraints import ConstraintError, validate_primary_key
from wayfeed.sources.formats import create_reader, create_writer
from wayfeed.sources.table import Table, build_range_predicate


def test_table_can_be_overwritten_from_its_own_data(spark, out_dir):
    table = Table(spark, out_dir)
    assert table.replace(spark.range(2)) == 2
    snapshot_df = table.read()
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(Table(spark, out_dir).read()) == [(10,), (11,)]
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(1))
        == [(0,), (1,)]
    )
    assert len(table.superseded()) == 1


def test_failed_write_or_validation_leaves_table_unchanged(spark, out_dir):
    table = Table(spark, out_dir)
    table.replace(spark.range(1))
    with pytest.raises((Py4JJavaError, SparkRuntimeException)):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('lost'), id) AS id")
        )
    with pytest.raises(ConstraintError):
        table.replace(
            spark.range(2).selectExpr("7L AS id"),
            check=lambda df: validate_primary_key(df, ["id"]),
        )
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_write_conflict_raises_and_preserves_concurrent_commit(spark, out_dir):
    table = Table(spark, out_dir)
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(1),
            check=lambda _: Table(spark, out_dir).replace(spark.range(5, 6)),
        )
    assert collect_sorted_rows(table.read()) == [(5,)]


def test_ensure_creates_empty_table_only_if_missing(spark, out_dir):
    table = Table(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.ensure("id BIGINT").read().dtypes == [("id", "bigint")]
    table.append(spark.range(1))
    assert table.ensure("id BIGINT").read().count() == 1


def test_appends_skip_replayed_batches_and_existing_keys(spark, out_dir):
    table = Table(spark, out_dir, partition_by="part")
    df = spark.range(6).selectExpr("id", "int(id DIV 2) AS part")
    assert [table.append(df.filter("id < 3"), batch_id=0) for _ in range(2)] == [3, 0]
    assert [table.append_new(df.filter("id > 1"), ["id"]) for _ in range(2)] == [3, 0]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert collect_sorted_rows(table.read_last_write(), "id") == [(3,), (4,), (5,)]


def test_strings_round_trip_through_json_lines_and_csv(spark, tmp_path):
    # Generate every short string of the characters that CSV or JSON treat specially.
    special_chars = ",\"\\\r\n\t #'\x00\ufeff\u2028é😀"
    texts = [None, "007", "null", "\\N", "long " * 20_000]
    texts += [
        "".join(characters)
        for length in range(4)
        for characters in product(special_chars, repeat=length)
    ]
    schema = "n INT, time TIMESTAMP_NTZ, a STRING, b STRING"
    rows = [
        (i, at("2026-03-29T01:30:00.000001"), text, text)
        for i, text in enumerate(texts)
    ]
    create_writer(spark.createDataFrame(rows, schema), "json").save(f"{tmp_path}/json")
    json_df = create_reader(spark, "json", schema).load(f"{tmp_path}/json")
    create_writer(json_df, "csv").save(f"{tmp_path}/csv")
    assert collect_sorted_rows(json_df) == rows
    rows_with_empty_as_null = [
        (i, time, a or None, b or None) for i, time, a, b in rows
    ]
    assert (
        collect_sorted_rows(create_reader(spark, "csv", schema).load(f"{tmp_path}/csv"))
        == rows_with_empty_as_null
    )


def test_malformed_record_fails_scan(spark, tmp_path):
    Path(tmp_path, "made_up.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        create_reader(spark, "csv", "a STRING, b STRING").load(str(tmp_path)).collect()


def test_version_manifest_size_is_bounded_across_appends(spark, out_dir, monkeypatch):
    monkeypatch.setattr("wayfeed.sources.table.WRITES_PER_NOTE", 2)
    table = Table(spark, out_dir)
    for i in range(7):
        table.append(spark.range(i, i + 1, numPartitions=1))
        assert (
            table.version().number,
            collect_sorted_rows(table.read_last_write()),
        ) == (i + 1, [(i,)])
    assert [table.read(version).count() for version in (5, None)] == [5, 7]
    assert (
        max(
            len(json.loads(manifest.read_text())["folders"])
            for manifest in Path(out_dir).glob("_versions/*.json")
        )
        == 2
    )


def test_range_predicate_coarsens_to_fit_max_ranges(spark, monkeypatch):
    keys_df = spark.range(100).filter("id IN (1, 3, 12, 95)")
    full_df = spark.range(100)
    for max_ranges, expected_count in ((4, 4), (3, 5), (2, 95)):
        monkeypatch.setattr("wayfeed.sources.table.MAX_RANGES", max_ranges)
        assert (
            full_df.filter(
                build_range_predicate(keys_df, "id", "id", "id DIV 10")
            ).count()
            == expected_count
        )
