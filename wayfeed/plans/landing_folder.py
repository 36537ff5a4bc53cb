"""Build the accumulated table from a landing folder in which each file is one snapshot of one area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, regexp_replace

from wayfeed.functions import alias_columns
from wayfeed.functions.times import parse_file_time
from wayfeed.operators.constraints import split_loads, split_by_rules
from wayfeed.operators.joins import lookup_join, materialize
from wayfeed.operators.merge import get_latest_records, upsert_full
from wayfeed.operators.shape import conform_columns
from wayfeed.plans.archive import CSV_MIRROR_PATH, write_csv_mirrors
from wayfeed.plans.silver import accumulated_table
from wayfeed.schemas import SILVER_MAX_LENGTHS, SILVER_SCHEMA
from wayfeed.session import checkpoint, resolve_output_dir
from wayfeed.sources.archive import (
    parse_csv_files,
    parse_jsonl_files,
    read_archive,
    read_files,
)
from wayfeed.sources.table import Table

_SCHEMA = f"{SILVER_SCHEMA}, file_path STRING"
_SNAPSHOT_KEY = ("extracted_at", "file_path")
_SKIP_RULES = {
    "not_a_pull": r"file_path NOT RLIKE r'(?s)^(csv/.*\.csv|json/.*\.jsonl)\z'",
    "no_time_in_name": "pulled_at IS NULL",
    "has_csv_twin": "has_twin AND endswith(file_path, '.jsonl')",
}


def load_folder(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Load files not yet in the ``<out_dir>/files`` ledger, record their outcomes, and return the accumulated table.

    A snapshot is read from ``csv/STEM.csv``, or else converted from ``json/STEM.jsonl``, and is accepted or rejected
    as a whole. Each id keeps the row from its latest snapshot regardless of file arrival order, so an interrupted
    run is safe to retry. The whole folder is listed, but only new snapshot files are read.
    """
    files_df = checkpoint(read_archive(spark, landing_dir).select("file_path"))
    silver_table = accumulated_table(spark, out_dir)
    ledger = Table(spark, f"{out_dir}/files").ensure(
        "file_path STRING, outcome STRING, reasons ARRAY<STRING>"
    )
    csv_mirrors_df = files_df.filter("endswith(file_path, '.csv')").selectExpr(
        "file_path AS csv_path", "true AS has_twin"
    )
    new_files = lookup_join(
        files_df, ledger.read().select("file_path"), ["file_path"], "left_anti"
    )
    new_files = new_files.select(
        "*",
        *alias_columns(
            csv_path=CSV_MIRROR_PATH, pulled_at=parse_file_time("file_path")
        ),
    )
    new_files = materialize(
        lookup_join(new_files, csv_mirrors_df, ["csv_path"], "left")
    )
    if new_files.rows or not silver_table.exists():
        snapshot_files, skipped_df = split_by_rules(new_files.df, _SKIP_RULES)
        records_df, unreadable_df = _read_snapshot_files(
            snapshot_files, landing_dir, out_dir
        )
        valid_df, invalid_df = split_loads(
            records_df, _SNAPSHOT_KEY, "id", SILVER_MAX_LENGTHS
        )
        _upsert_newer(silver_table, get_latest_records(valid_df, ["id"], _SNAPSHOT_KEY))

        rejected_df = unreadable_df.union(invalid_df.select("file_path", "reasons"))
        outcomes_df = snapshot_files.select("file_path").join(
            rejected_df, "file_path", "left"
        )
        outcomes_df = outcomes_df.selectExpr(
            "file_path", "nvl2(reasons, 'rejected', 'loaded') AS outcome", "reasons"
        )
        ledger.append(
            outcomes_df.union(
                skipped_df.selectExpr("file_path", "'skipped'", "reasons")
            )
        )
    return silver_table.read()


def _read_snapshot_files(
    snapshot_files: DataFrame, landing_dir: str, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records of the readable files, and the paths of the unreadable files with their error reasons."""
    jsonl_df, csv_df = (
        read_files(
            snapshot_files.filter(col("file_path").endswith(extension)), landing_dir
        )
        for extension in (".jsonl", ".csv")
    )
    parsed_jsonl_df = checkpoint(parse_jsonl_files(jsonl_df))
    converted_df = write_csv_mirrors(parsed_jsonl_df.filter("problem IS NULL"), out_dir)
    # Parse each CSV mirror under its source path plus ".csv", which cannot collide with a real snapshot file.
    csv_mirrors_df = converted_df.selectExpr(
        "concat(file_path, '.csv') AS file_path", "csv_text AS file_text"
    )
    parsed_csv_df = parse_csv_files(csv_df.union(csv_mirrors_df))
    parsed_csv_df = checkpoint(
        parsed_csv_df.withColumn(
            "file_path", regexp_replace("file_path", r"(?<=\.jsonl)\.csv\z", "")
        )
    )
    unreadable_df = parsed_csv_df.union(parsed_jsonl_df).filter("problem IS NOT NULL")
    records_df = parsed_csv_df.select(
        *alias_columns(extracted_at=parse_file_time("file_path")),
        "file_path",
        inline("records"),
    )
    return records_df, unreadable_df.selectExpr(
        "file_path", "array(problem) AS reasons"
    )


def _upsert_newer(silver_table: Table, updates: DataFrame) -> None:
    updates = conform_columns(updates, _SCHEMA)
    if not silver_table.exists():
        silver_table.replace(updates)
        return
    existing_df = silver_table.read_or(updates)
    snapshot_key_sql = f"struct({', '.join(_SNAPSHOT_KEY)})"
    newer_df = updates.join(
        existing_df.selectExpr("id", f"{snapshot_key_sql} AS held"), "id", "left"
    ).filter(f"held IS NULL OR {snapshot_key_sql} > held")
    if (pending_updates := materialize(newer_df.drop("held"))).rows:
        silver_table.replace(upsert_full(existing_df, pending_updates, ["id"]))


def landing_folder_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert, validate and load each snapshot in the ``json`` and ``csv`` folders of ``data_dir`` exactly once."""
    return load_folder(
        spark, data_dir, resolve_output_dir(spark, "landing_folder_load", out_dir)
    )
