"""Jobs that scan, convert and reconcile the archive of landed files, and backfill silver from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import materialize
from wayfeed.operators.merge import get_latest_records, upsert_full
from wayfeed.operators.shape import empty_to_null
from wayfeed.plans.silver import accumulated_table
from wayfeed.schemas import DISRUPTION_FIELDS
from wayfeed.session import checkpoint, resolve_output_dir
from wayfeed.sources.archive import (
    csv_text,
    is_safe_relative_path,
    parse_csv_files,
    parse_jsonl_files,
    read_archive,
    with_files_written,
)
from wayfeed.sources.filesystem import HadoopDirectory
from wayfeed.sources.inputs import read_input
from wayfeed.sources.table import Table

CSV_MIRROR_PATH = (
    r"regexp_replace(regexp_replace(file_path, '^json/', 'csv/'), r'\.jsonl\z', '.csv')"
)
_OWNER_MARKER_FILE = "_written_by_wayfeed.json"


def filter_valid_files(parsed: DataFrame, out_dir: str) -> DataFrame:
    """The parsed files without a problem. The others are listed, with theirs, in ``<out_dir>/rejected_files``."""
    parsed = checkpoint(parsed)
    rejected = parsed.filter("problem IS NOT NULL").select("file_path", "problem")
    Table(parsed.sparkSession, f"{out_dir}/rejected_files").replace(rejected)
    return parsed.filter("problem IS NULL")


def extract_archive_records(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Return one row per record in the valid files, with the file path and the snapshot timestamp from its name."""
    return filter_valid_files(parsed, out_dir).selectExpr(
        "file_path", "snapshot_ts", "inline(records)"
    )


def create_missing_csv_mirrors(files: DataFrame, out_dir: str) -> DataFrame:
    """Write a CSV mirror for every valid, non-empty JSON Lines file that lacks one.

    Mirrors are written to ``<out_dir>/mirror`` and recorded in the table ``<out_dir>/converted``. A mirror whose
    path would escape the mirror directory is stored in that table only. Malformed files are recorded as rejected
    whether or not they have a mirror.
    """
    existing_csvs = materialize(
        files.filter("endswith(file_path, '.csv')").selectExpr("file_path AS csv_path")
    )
    valid_files = filter_valid_files(parse_jsonl_files(files), out_dir).withColumn(
        "csv_path", expr(CSV_MIRROR_PATH)
    )
    converted_table = Table(files.sparkSession, f"{out_dir}/converted")
    converted_table.replace(
        write_csv_mirrors(
            valid_files.join(existing_csvs.broadcast_if_small(), "csv_path", "anti"),
            out_dir,
        )
    )
    return converted_table.read().drop("path_in_mirror")


def write_csv_mirrors(valid_files: DataFrame, out_dir: str) -> DataFrame:
    """Return CSV mirrors of the non-empty parsed files. Evaluating the result writes them to ``<out_dir>/mirror``."""
    mirror_dir = HadoopDirectory(valid_files.sparkSession, f"{out_dir}/mirror")
    if not mirror_dir.has(_OWNER_MARKER_FILE):
        if mirror_dir.last_name("[^_]*"):
            raise FileExistsError(
                f"{mirror_dir.uri()} holds files that this job did not write"
            )
        mirror_dir.write_note(_OWNER_MARKER_FILE, "CSV twins of JSON Lines files")
    csv_files = valid_files.filter("size(records) > 0").select(
        "file_path",
        *alias_columns(
            csv_path=CSV_MIRROR_PATH,
            records="bigint(size(records))",
            csv_text=csv_text("records"),
        ),
    )
    csv_files = csv_files.withColumn(
        "path_in_mirror", when(is_safe_relative_path("csv_path"), col("csv_path"))
    )
    return with_files_written(csv_files, mirror_dir.uri(), "path_in_mirror", "csv_text")


def reconcile_mirrors(files: DataFrame) -> DataFrame:
    """Compare ``json/STEM.jsonl`` with ``csv/STEM.csv`` and return one reconciliation row per stem.

    Records are compared as multisets, treating empty strings as null. Only their hashes are shuffled.
    """
    values_sql = ", ".join(f"coalesce(record.{name}, '')" for name in DISRUPTION_FIELDS)

    def hash_records(parsed: DataFrame, file_format: str, extension: str) -> DataFrame:
        stem = (
            rf"regexp_extract(file_path, r'(?s)^{file_format}/(.*)\.{extension}\z', 1)"
        )
        return parsed.select(
            *alias_columns(stem=stem, broken="problem IS NOT NULL"), "records"
        ).selectExpr(
            "stem",
            "broken",
            f"{file_format == 'json'} AS is_json",
            f"explode_outer(transform(records, record -> unhex(sha2(to_json(array({values_sql})), 256)))) AS digest",
        )

    record_hashes = hash_records(
        parse_jsonl_files(files.filter("startswith(file_path, 'json/')")),
        "json",
        "jsonl",
    ).union(
        hash_records(
            parse_csv_files(files.filter("startswith(file_path, 'csv/')")), "csv", "csv"
        )
    )
    record_counts = record_hashes.groupBy("stem", "digest").agg(
        *alias_columns(
            in_json="count_if(is_json AND digest IS NOT NULL)",
            in_csv="count_if(NOT is_json AND digest IS NOT NULL)",
            json_broken="max(IF(is_json, broken, NULL))",
            csv_broken="max(IF(is_json, NULL, broken))",
        )
    )
    both_valid = "NOT max(json_broken) AND NOT max(csv_broken)"
    return record_counts.groupBy("stem").agg(
        *alias_columns(
            status="CASE WHEN max(json_broken) IS NULL THEN 'json_missing' "
            "WHEN max(csv_broken) IS NULL THEN 'csv_missing' "
            "WHEN max(json_broken) THEN 'json_broken' WHEN max(csv_broken) THEN 'csv_broken' "
            "WHEN bool_or(in_json != in_csv) THEN 'different' ELSE 'equal' END",
            json_records="IF(NOT max(json_broken), sum(in_json), NULL)",
            csv_records="IF(NOT max(csv_broken), sum(in_csv), NULL)",
            only_json=f"IF({both_valid}, sum(greatest(in_json - in_csv, 0)), NULL)",
            only_csv=f"IF({both_valid}, sum(greatest(in_csv - in_json, 0)), NULL)",
        )
    )


def backfill(files: DataFrame, initial_df: DataFrame, out_dir: str) -> DataFrame:
    """Upsert archived records into the accumulated table, seeded from ``initial_df``, and return the upserted rows.

    The latest archived record for each id is inserted if the id is missing, or replaces the stored row if
    its file is newer. The backfill is idempotent: a second run writes nothing.
    """
    table = accumulated_table(files.sparkSession, out_dir)
    silver = table.read_or(initial_df)
    rejection_reason = expr(
        "coalesce(problem, IF(snapshot_ts IS NULL, 'no_time_in_name', NULL))"
    )
    records = (
        filter_valid_files(
            parse_jsonl_files(files).withColumn("problem", rejection_reason), out_dir
        )
        .selectExpr("file_path", "snapshot_ts", "posexplode(records) AS (line, record)")
        .selectExpr("record.*", "snapshot_ts AS extracted_at", "file_path", "line")
    )
    records = empty_to_null(records, DISRUPTION_FIELDS).filter("id IS NOT NULL")
    upserts = materialize(
        get_latest_records(records, ["id"], ["extracted_at", "file_path", "line"])
        .join(silver.selectExpr("id", "extracted_at AS stored_at"), "id", "left")
        .filter("stored_at IS NULL OR extracted_at > stored_at")
        .selectExpr(
            *DISRUPTION_FIELDS,
            "extracted_at",
            "IF(stored_at IS NULL, 'insert', 'update') AS action",
        )
    )
    if upserts.rows or not table.exists():
        table.replace(upsert_full(silver, upserts, ["id"]))
    return upserts.df


def _read_archive_files(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    """Read the files under ``archive_dir`` if given, otherwise those in the input table."""
    return (
        read_archive(spark, archive_dir)
        if archive_dir
        else read_input(spark, data_dir, "archive_files")
    )


def jsonl_archive_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Read the archived JSON Lines files with a fixed schema, parsing snapshot timestamps from the file names."""
    parsed = parse_jsonl_files(_read_archive_files(spark, data_dir, archive_dir))
    return extract_archive_records(
        parsed, resolve_output_dir(spark, "jsonl_archive_scan", out_dir)
    )


def csv_archive_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Read the archived CSV files with strict bulk load rules, rejecting malformed files entirely."""
    parsed = parse_csv_files(_read_archive_files(spark, data_dir, archive_dir))
    return extract_archive_records(
        parsed, resolve_output_dir(spark, "csv_archive_scan", out_dir)
    )


def jsonl_to_csv_convert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Convert the archived JSON Lines files that have no CSV mirror yet."""
    files = _read_archive_files(spark, data_dir, archive_dir)
    return create_missing_csv_mirrors(
        files, resolve_output_dir(spark, "jsonl_to_csv_convert", out_dir)
    )


def archive_twin_check(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Reconcile the mirrored JSON Lines and CSV directories, reporting missing, malformed and mismatched files."""
    return reconcile_mirrors(_read_archive_files(spark, data_dir, archive_dir))


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Insert missing disruptions and update stale rows from the archive, without overwriting newer ones."""
    files = _read_archive_files(spark, data_dir, archive_dir)
    initial_df = read_input(spark, data_dir, "road_disruptions")
    return backfill(
        files, initial_df, resolve_output_dir(spark, "archive_backfill", out_dir)
    )
