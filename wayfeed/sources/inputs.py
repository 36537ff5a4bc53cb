"""Read input tables from a data directory.

Each table is a Parquet file or directory called ``<name>.parquet``. A published table ``<name>`` in the same
directory takes precedence, so jobs can be chained by using one job's ``out_dir`` as the next job's ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfeed.functions import quoted
from wayfeed.operators.merge import get_latest_records
from wayfeed.schemas import FIRST_SEEN_FIELDS, INPUT_SCHEMAS, SILVER_COLUMNS
from wayfeed.session import apply_defaults
from wayfeed.sources.filesystem import HadoopDirectory
from wayfeed.sources.merging import MergeTable
from wayfeed.sources.table import Table

SILVER_TABLE = "road_disruptions"


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of a plain Parquet input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    apply_defaults(spark)
    published_table = Table(spark, f"{data_dir}/{table_name}")
    if published_table.exists():
        return (
            open_silver_table(spark, data_dir).read().select(*SILVER_COLUMNS)
            if table_name == SILVER_TABLE
            else published_table.read()
        )
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether an optional input table exists."""
    return (
        HadoopDirectory(spark, data_dir).has(f"{table_name}.parquet")
        or Table(spark, f"{data_dir}/{table_name}").exists()
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of a file, or of all data files under a directory."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


def get_input_fingerprint(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a fingerprint that changes whenever the input table does. Only metadata is read."""
    published_table = Table(spark, f"{data_dir}/{table_name}")
    if published_table.exists():
        return f"version {published_table.version().number} of {HadoopDirectory(spark, published_table.path).uri()}"
    files = list_files(spark, get_input_path(data_dir, table_name))
    return files.selectExpr(
        "concat_ws(' ', count(*), 'files', hex(bit_xor(xxhash64(*))))"
    ).first()[0]


def open_silver_table(spark: SparkSession, base_dir: str) -> MergeTable:
    """Open the silver table in ``base_dir``. Batch jobs overwrite it; streaming jobs merge into it incrementally."""
    return MergeTable(spark, f"{base_dir}/{SILVER_TABLE}", "id", in_feed_order)


def in_feed_order(rows: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the latest record according to the feed position in ``newest``.

    If an ``oldest`` column is present, first-seen fields come from the earliest record by that column.
    """
    first_seen_cols = (*FIRST_SEEN_FIELDS, "oldest") if "oldest" in rows.columns else ()
    return get_latest_records(rows, ["id"], ["newest"], first_seen_cols, ["oldest"])


def get_silver_relation(spark: SparkSession, data_dir: str) -> str:
    """Return the silver table as a session-independent SQL relation that reflects subsequent loads.

    For a published table, the query resolves the latest version manifest and prunes directories not listed in it.
    Spark warns that it ignores ``_versions`` because of the leading underscore, but still reads the manifests.
    """
    apply_defaults(spark)
    published_table = Table(spark, f"{data_dir}/{SILVER_TABLE}")
    if not published_table.exists():
        return f"parquet.{quoted(HadoopDirectory(spark, get_input_path(data_dir, SILVER_TABLE)).uri())}"
    table_uri = HadoopDirectory(spark, published_table.path).uri()
    stored_cols = published_table.read().columns
    active_dirs_sql = (
        f"SELECT max_by(folders, number) FROM json.{quoted(f'{table_uri}/_versions')}"
    )
    source_sql = f"parquet.{quoted(table_uri)} WHERE array_contains(({active_dirs_sql}), concat('write=', write))"
    if "newest" not in stored_cols:
        return f"(SELECT * FROM {source_sql})"
    first_seen_cols = FIRST_SEEN_FIELDS if "oldest" in stored_cols else ()
    earliest_template = "min_by({0}, struct(oldest)) AS {0}"
    latest_template = "max_by({0}, struct(newest)) AS {0}"
    agg_exprs = (
        (earliest_template if name in first_seen_cols else latest_template).format(name)
        for name in SILVER_COLUMNS[1:]
    )
    return f"(SELECT id, {', '.join(agg_exprs)} FROM {source_sql} GROUP BY id)"
