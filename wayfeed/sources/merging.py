"""A keyed merge-on-read table whose amortized write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wayfeed.operators.joins import materialize
from wayfeed.sources.table import Table, build_range_predicate

MAX_PENDING_WRITES = 64


class KeySet:
    """A batch with one row per string ``key``, used to look up matching stored rows."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        materialized = materialize(rows)
        self.rows, self._key = materialized.df, key
        self._keys = materialized.select(key).broadcast_if_small()
        self._in_ranges = build_range_predicate(
            self.rows,
            key,
            *(
                f"left({key}, length({key}) - {suffix_length})"
                for suffix_length in (3, 5, 7)
            ),
        )

    def pick(self, stored_df: DataFrame) -> DataFrame:
        """Filter stored rows to the batch's keys. Range predicates let the scan skip data between key ranges."""
        return stored_df.filter(self._in_ranges).join(
            self._keys, self._key, "left_semi"
        )


class MergeTable:
    """A merge-on-read table whose rows are merged by ``combine``, which must be associative and commutative.

    Rows are merged per ``key``, and files are sorted by it. Each batch is combined and appended as a delta; readers
    merge only the keys that have deltas. Once the deltas are as large as the base, the next batch compacts the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.table = Table(spark, path)
        self._key = key
        self._combine = combine

    def start_with(self, rows: DataFrame) -> MergeTable:
        """Initialize the table from already merged rows if it does not exist."""
        if not self.table.exists():
            self._rewrite(rows)
        return self

    def start_empty(self, schema: str) -> MergeTable:
        """Create an empty table if it does not exist."""
        self.table.ensure(schema)
        return self

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Atomically merge a batch into the table, skipping batches that are already committed."""
        version = self.table.version()
        if batch_id <= version.batch_id:
            return
        base_size, *delta_sizes = version.writes or [0]
        if delta_sizes and sum(delta_sizes) >= base_size:
            self._rewrite(self._combine(self.table.read().unionByName(rows)), batch_id)
        elif len(delta_sizes) >= MAX_PENDING_WRITES:
            delta_df = self._combine(self.table.read_parts()[1].unionByName(rows))
            self.table.replace_additions(
                delta_df.sortWithinPartitions(self._key), batch_id
            )
        else:
            self.table.append(
                self._combine(rows).sortWithinPartitions(self._key), batch_id
            )

    def compact(self) -> None:
        """Compact pending deltas into the base, for consumers that read the data files directly."""
        if len(self.table.version().writes) > 1:
            self._rewrite(self.read())

    def read(self) -> DataFrame:
        """Read the merged table. Rows without deltas avoid a shuffle if the delta keys are small enough to broadcast."""
        if len(self.table.version().writes) <= 1:
            return self.table.read_parts()[0]
        base_df, delta_df = self.table.read_parts()
        delta_keys = materialize(
            delta_df.select(self._key).distinct()
        ).broadcast_if_small()
        merged_df = self._combine(
            base_df.join(delta_keys, self._key, "left_semi").unionByName(delta_df)
        )
        return (
            base_df.join(delta_keys, self._key, "left_anti")
            .unionByName(merged_df)
            .select(*base_df.columns)
        )

    def read_keys(self, keys: KeySet) -> DataFrame:
        """Read the merged rows for ``keys``. Other rows are filtered out during the scan to avoid shuffling them."""
        return self._combine(keys.pick(self.table.read()))

    def _rewrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self.table.replace(rows.orderBy(self._key), batch_id=batch_id)
