"""Versioned file-based tables with atomic commits.

Spark cannot overwrite a directory it is reading, and a failed overwrite leaves a partial table. Each write
therefore goes to a new directory, after which a numbered commit file in ``_versions`` lists the directories
that make up the table. Readers use the latest commit. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import operator
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from wayfeed.functions import alias_columns, quoted
from wayfeed.operators.joins import lookup_join
from wayfeed.operators.shape import conform_columns
from wayfeed.session import generate_unique_name
from wayfeed.sources.filesystem import HadoopDirectory
from wayfeed.sources.formats import create_reader, create_writer

WRITES_PER_NOTE = 128
MAX_RANGES = 128


@dataclass(frozen=True)
class Version:
    """Metadata for a committed table version; version 0 means the table does not exist yet.

    ``writes`` holds the row counts of the last full write and each later append. ``batch_id`` is the last
    committed micro-batch, and ``source`` identifies the state of the source data the table was derived from.
    A commit file lists a bounded number of writes and references an ``earlier`` commit for the rest.
    """

    number: int = 0
    schema: dict | None = None
    file_format: str = "parquet"
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    writes: list[int] = field(default_factory=list)
    batch_id: int = -1
    source: str | None = None
    earlier: int = 0


class Table:
    """A versioned table at ``path``. ``file_format`` and ``partition_by`` apply only when the table is created.

    Rows appended to a partition are rebalanced into a small number of files and sorted by ``sort_by``, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._sort_by = [sort_by] if sort_by else []
        self._absent = Version(file_format=file_format, partition_by=partition_by)
        self._notes = HadoopDirectory(spark, f"{path}/_versions")

    def version(self, version_number: int | None = None) -> Version:
        """Return the metadata of the given version, defaulting to the latest."""
        commits = [self._note(version_number)]
        while commits[0].earlier:
            commits.insert(0, self._note(commits[0].earlier))
        folders = [folder for commit in commits for folder in commit.folders]
        return replace(
            commits[-1],
            folders=folders,
            writes=[row_count for commit in commits for row_count in commit.writes],
            earlier=0,
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._notes.has(_commit_file_name(1))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, which can happen after a restart."""
        return batch_id <= self._note().batch_id

    def ensure(self, schema: str) -> Table:
        """Create an empty table if it does not exist; an existing table is left unchanged."""
        if not self.exists():
            self._publish(
                replace(self._absent, schema=StructType.fromDDL(schema).jsonValue())
            )
        return self

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        version = self.version(version_number)
        if not version.number:
            raise FileNotFoundError(f"No table is published at {self.path}")
        return self._load(version)

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the latest commit."""
        version = self._note()
        previous_folders = (
            set(self._note(version.number - 1).folders) if version.number > 1 else set()
        )
        return self._load(
            replace(
                version,
                folders=[
                    folder
                    for folder in version.folders
                    if folder not in previous_folders
                ],
            )
        )

    def read_parts(self) -> tuple[DataFrame, DataFrame]:
        """Return an unpartitioned table's base rows (first write) and delta rows (later appends)."""
        version = self.version()
        base_folders = version.folders[:1]
        delta_folders = version.folders[1:]
        return self._load(replace(version, folders=base_folders)), self._load(
            replace(version, folders=delta_folders)
        )

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read the table conformed to the schema of ``default_df``, or return ``default_df`` if there is no table."""
        return (
            conform_columns(self.read(), default_df.schema)
            if self.exists()
            else default_df
        )

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        batch_id: int | None = None,
        rows_per_file: int | None = None,
        source: str | None = None,
    ) -> int:
        """Overwrite the table and return the row count. Nothing is committed if ``check`` raises on the written data."""
        staged = replace(self._write(rows, self._note(), rows_per_file), source=source)
        if check:
            check(self._load(staged))
        self._publish(staged, batch_id)
        return sum(staged.writes)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append ``rows`` and return the number written. An already committed micro-batch is skipped."""
        current = self._note()
        if batch_id is not None and batch_id <= current.batch_id:
            return 0
        if current.partition_by:
            rows = rows.hint("rebalance", current.partition_by).sortWithinPartitions(
                current.partition_by, *self._sort_by
            )
        staged = self._write(rows, current)
        if len(current.writes) >= WRITES_PER_NOTE:
            current = replace(current, folders=[], writes=[], earlier=current.number)
        if staged.folders or not current.number or batch_id is not None:
            combined = replace(
                staged,
                folders=current.folders + staged.folders,
                writes=current.writes + staged.writes,
                earlier=current.earlier,
            )
            self._publish(combined, batch_id)
        return sum(staged.writes)

    def replace_additions(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace an unpartitioned table's deltas (all appends after the first write) with ``rows``."""
        current = self.version()
        staged = self._write(rows, current)
        self._publish(
            replace(
                staged,
                folders=current.folders[:1] + staged.folders,
                writes=current.writes[:1] + staged.writes,
            ),
            batch_id,
        )

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Append only the rows whose keys are not in the table yet, making reruns idempotent.

        In a partitioned table, each key must belong to one partition; only partitions in the range of ``rows`` are scanned.
        """
        version = self.version()
        if version.folders:
            existing_df = self._load(version)
            if version.partition_by:
                existing_df = existing_df.filter(
                    build_range_predicate(rows, version.partition_by)
                )
            rows = lookup_join(
                rows, existing_df.select(*keys).distinct(), keys, "left_anti"
            ).select(*rows.columns)
        return self.append(rows)

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite the partitions present in ``rows``, leaving the files of other partitions untouched."""
        current = self.version()
        staged = self._write(rows, current)
        replaced_partitions = {folder.partition("/")[2] for folder in staged.folders}
        retained_folders = [
            folder
            for folder in current.folders
            if folder.partition("/")[2] not in replaced_partitions
        ]
        self._publish(replace(staged, folders=retained_folders + staged.folders))
        return sum(staged.writes)

    def superseded(self) -> list[str]:
        """List the directories the latest version does not reference. Delete them only while no writer is active."""
        active_folders = {folder.partition("/")[0] for folder in self.version().folders}
        return [
            f"{self.path}/{name}"
            for name in HadoopDirectory(self.spark, self.path).names("write=*")
            if name not in active_folders
        ]

    def _note(self, version_number: int | None = None) -> Version:
        """Read one commit file, by default the latest. Versions are consecutive, so no directory listing is needed."""
        if not version_number:
            upper_bound = 1
            while self._notes.has(_commit_file_name(upper_bound)):
                upper_bound *= 2
            version_number = bisect_left(
                range(1, upper_bound),
                True,
                upper_bound // 2,
                key=lambda n: not self._notes.has(_commit_file_name(n)),
            )
        return (
            Version(**self._notes.read_note(_commit_file_name(version_number)))
            if version_number
            else self._absent
        )

    def _write(
        self, rows: DataFrame, base_version: Version, rows_per_file: int | None = None
    ) -> Version:
        """Stage ``rows`` in a new directory and return a copy of ``base_version`` that references only this write."""
        write_dir = f"write={generate_unique_name()}"
        observation = Observation()
        observed_df = rows.observe(observation, *alias_columns(rows="count(*)"))
        create_writer(observed_df, base_version.file_format, rows_per_file).save(
            f"{self.path}/{write_dir}", partitionBy=base_version.partition_by
        )
        row_count = observation.get["rows"]
        if base_version.partition_by:
            folders = [
                f"{write_dir}/{partition_dir}"
                for partition_dir in HadoopDirectory(
                    self.spark, f"{self.path}/{write_dir}"
                ).names("*=*")
            ]
        else:
            folders = [write_dir] if row_count else []
        return replace(
            base_version,
            schema=rows.schema.jsonValue(),
            folders=folders,
            writes=[row_count] * bool(row_count),
            earlier=0,
        )

    def _load(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return conform_columns(self.spark.range(0).filter("false"), schema)
        reader = create_reader(self.spark, version.file_format, schema).option(
            "basePath", self.path
        )
        return reader.load(
            [f"{self.path}/{folder}" for folder in version.folders]
        ).selectExpr(*map(quoted, schema.names))

    def _publish(self, version: Version, batch_id: int | None = None) -> None:
        batch_id = version.batch_id if batch_id is None else batch_id
        next_version = replace(version, number=version.number + 1, batch_id=batch_id)
        self._notes.write_note(
            _commit_file_name(next_version.number), asdict(next_version)
        )


def build_range_predicate(rows: DataFrame, column: str, *groupings: str) -> Column:
    """Build a range predicate on ``column`` that covers ``rows``, for partition pruning and page skipping.

    Uses one range per group for the first of ``groupings`` (finest first) within ``MAX_RANGES``, or else a single range.
    """
    for group_keys in (*([expr(grouping)] for grouping in groupings), []):
        bounds = (
            rows.groupBy(*group_keys)
            .agg(F.min(column).cast("string"), F.max(column).cast("string"))
            .take(MAX_RANGES + 1)
        )
        if len(bounds) <= MAX_RANGES:
            break
    # Pass the bounds as strings, because a Python datetime would be interpreted as an instant in a time zone.
    data_type = rows.schema[column].dataType
    predicates = [
        col(column).between(*(lit(bound).cast(data_type) for bound in row[-2:]))
        for row in bounds
    ] or [lit(False)]
    # OR the predicates pairwise into a balanced tree, since Parquet evaluates a long chain recursively.
    while len(predicates) > 1:
        predicates = [
            *map(operator.or_, predicates[::2], predicates[1::2]),
            *predicates[len(predicates) // 2 * 2 :],
        ]
    return predicates[0]


def _commit_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
