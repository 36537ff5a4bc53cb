"""DataFrame helpers for corpus operators: size-bounded Arrow UDFs, checkpointing, sampling and connected components."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfeed.functions import quoted, unique_column_name
from wayfeed.llm.arrays import run_start_mask
from wayfeed.operators.graph import EDGES_PER_CHUNK, connected_components
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.session import resolve_output_dir, generate_unique_name
from wayfeed.sources.filesystem import HadoopDirectory

Columns = Mapping[str, Any]

# NumPy needs tens of bytes of working memory per byte of text, so batches are split into slices of this size.
SLICE_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_column(name: str, keep_null: bool = False) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD. Nulls become empty unless ``keep_null`` is set."""
    sanitized = make_valid_utf8(col(quoted(name)).cast("string"))
    return sanitized if keep_null else coalesce(sanitized, lit(""))


def id_column(name: str) -> Column:
    """Cast an ID column to long."""
    return col(quoted(name)).cast("long")


def join_lookup_column(
    df: DataFrame, lookup: MaterializedFrame, **keys: Column
) -> tuple[DataFrame, str]:
    """Left-join the single non-key column of ``lookup`` onto ``df``, returning the result and the column's alias."""
    aliases = {name: unique_column_name(f"_{name}", df) for name in lookup.df.columns}
    keyed_df = df.withColumns({aliases[name]: key for name, key in keys.items()})
    join_keys = [aliases[name] for name in keys]
    (value_col,) = set(aliases.values()) - set(join_keys)
    return (
        lookup_join(
            keyed_df, lookup.renamed(*aliases.values()), join_keys, "left"
        ).drop(*join_keys),
        value_col,
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``source`` as a scalar Arrow UDF and add its output columns, replacing any of the same name."""
    spark_schema = _prepare_python_map(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _split_batch(
                pa.record_batch({"source": batch}), slice_bytes
            ):
                yield pa.record_batch(
                    func(batch_slice["source"]), arrow_schema
                ).to_struct_array()

    # Mark the UDF as non-deterministic so that filtering on a new column does not evaluate it twice.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = unique_column_name("_found", df)
    new_columns = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, udf(source)).withColumns(new_columns).drop(result_col)
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded Arrow slice of ``df``."""
    return map_stream(df, lambda slices: map(func, slices), schema)


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition of ``df``, passed as an iterator of size-bounded Arrow slices."""
    spark_schema = _prepare_python_map(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in _split_batch(batch)
        ):
            yield pa.record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def store(df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Checkpoint ``df`` to a new Parquet table in ``out_dir`` (default: the shared directory) and read it back.

    Enables shuffle file cleanup during the write, as the files would otherwise accumulate until garbage collection.
    """
    spark = df.sparkSession
    path = f"{resolve_output_dir(spark, 'corpus', out_dir)}/{generate_unique_name()}"
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(path)


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its connected ``component``, the smallest reachable node."""
    materialized = materialize(edges)
    # Coalesce into full chunks, which contract the graph in the fewest iterations.
    coalesced_df = materialized.df.coalesce(1 + materialized.rows // EDGES_PER_CHUNK)
    return connected_components(coalesced_df).select("node", "component")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, regardless of where the driver imported it from."""
    _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    root = Path(__file__).parents[1]
    if not root.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    code_dir = HadoopDirectory(spark, resolve_output_dir(spark, "code"))
    zip_name = f"{root.name}-{generate_unique_name()}.zip"
    code_dir.write_file(zip_name, buffer.getvalue())
    context.addPyFile(f"{code_dir.uri()}/{zip_name}")


def _prepare_python_map(spark: SparkSession, schema: str) -> StructType:
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(4 * SLICE_BYTES))
    return StructType.fromDDL(schema)


def _split_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into evenly sized slices of about ``slice_bytes``."""
    row_sizes = sum(map(_value_sizes, batch.columns))
    total_bytes = int(row_sizes.sum())
    target_bytes = total_bytes // (1 + total_bytes // slice_bytes) + 1
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(row_sizes) - row_sizes) // target_bytes)
    )
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def _value_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_struct(column.type):
        return sum(map(_value_sizes, column.flatten()))
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return 8 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        return 8 + 4 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
            np.int64
        )
    return np.full(len(column), 8)
