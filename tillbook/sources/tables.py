"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old files before the new ones exist, so a failed job
loses the table and readers can see partial data. Here every write is staged in a new folder and
then committed by a small numbered manifest that lists the table's folders::

    data/write=3f9c.../sales_month=2024-01-01/part-....parquet
    versions/0000000/007.json

Committed files are immutable; ``upkeep`` compacts and expires them. A table supports one writer at
a time: if another commit happens during a write, that write fails and has no effect.
"""

import dataclasses
import math
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillbook.operators.joins import null_safe_join
from tillbook.operators.sizing import TASK_ROWS, get_parallelism_settings
from tillbook.schema import TEXT, build_schema
from tillbook.session import configured
from tillbook.sources import files

# A partition value: a yyyy-MM-dd date, or None for rows without one.
Partition = str | None

# SQL for a row's file path in a partitioned table, in the relative form used by manifests.
ROW_FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -3)"

# Filters skip whole Parquet row groups, so target many per partition, within these row counts.
_TARGET_BLOCK_COUNT = 128
_BLOCK_ROW_BOUNDS = (1_000, 100_000)
_TYPICAL_PARTITION_COUNT = 24

# Writes are spread across all cores, subject to bounds on the bytes that each task sorts.
_SHUFFLED_ROW_BYTES = 80
_TASK_BYTES = (2 * 1024**2, TASK_ROWS * _SHUFFLED_ROW_BYTES)
_FILES_PER_TASK = 128

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """The manifest of one committed table version.

    The data consists of ``folders``, excluding ``dropped_files``. ``attached`` holds named lists
    of auxiliary folders that are committed with the data. ``progress`` records the processed
    offset of each input, so jobs can skip work they have already done. ``generation`` counts
    full overwrites.
    """

    number: int = 0
    generation: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    dropped_files: list[str] = field(default_factory=list)
    compacted: list[str] = field(default_factory=list)
    attached: dict[str, list[str]] = field(default_factory=dict)
    catalog_name: str | None = None
    published_at: float = 0.0

    def followed_by(
        self, folders: list[str], progress: Mapping[str, int] | None = None
    ) -> Self:
        """Return the next version in the same generation."""
        active_folders = set(folders)
        return self.but(
            number=self.number + 1,
            folders=folders,
            progress={**self.progress, **(progress or {})},
            dropped_files=[
                file for file in self.dropped_files if folder_of(file) in active_folders
            ],
            compacted=[folder for folder in self.compacted if folder in active_folders],
        )

    def replaced_by(self, folders: list[str]) -> "Version":
        """Return the first version of the next generation."""
        next_version = Version(self.number + 1, self.generation + 1, folders)
        return next_version.but(catalog_name=self.catalog_name)

    def but(self, **changes: object) -> Self:
        """Return a copy with the given fields replaced."""
        return dataclasses.replace(self, **changes)


@dataclass(frozen=True)
class Table:
    """A table at ``path``, optionally partitioned by a date column and sorted within each file.

    ``derive`` computes derived columns. It runs last to keep their values out of the shuffle and
    sort. ``snapshot`` and ``sized_for`` set the last three fields.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None
    pinned: Version | None = None
    rows_to_write: float = math.inf
    partition_rows: float = math.inf

    def snapshot(self) -> Self:
        """Return the table pinned to its current version, for read-modify-write operations.

        Reads do not see later commits, and a write from the snapshot fails if there has been one.
        """
        return dataclasses.replace(self, pinned=self.version())

    def sized_for(
        self, row_count: int, partitions: float = _TYPICAL_PARTITION_COUNT
    ) -> Self:
        """Return a copy tuned to write about ``row_count`` rows. The default is unbounded."""
        sizes = {"rows_to_write": row_count, "partition_rows": row_count / partitions}
        return dataclasses.replace(self, **sizes)

    def measured_for(self, rows: DataFrame) -> Self:
        """Return a copy tuned to write ``rows``, using their row-weighted mean partition size."""
        count = col("count").cast("double")
        partition_counts = rows.groupBy(*self._partition_columns).count()
        total, sum_of_squares = partition_counts.agg(
            F.sum(count), F.sum(count * count)
        ).first()
        return (
            self.sized_for(int(total), total * total / sum_of_squares)
            if total
            else self.sized_for(0)
        )

    def version(self) -> Version:
        """Return the pinned or latest version, or the empty version 0 before the first commit."""
        return self.pinned or self.version_numbered(self._latest_number())

    def version_numbered(self, number: int) -> Version:
        """Load an unexpired version by number."""
        if not number:
            return Version()
        return Version(**files.read_json(self.spark, self.version_file(number)))

    def version_file(self, number: int) -> str:
        """Return the path of a version's manifest.

        Each folder holds 1,000 versions, so finding the latest never requires listing them all.
        """
        return f"{self.path}/versions/{number // 1000:07}/{number % 1000:03}.json"

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read all or selected partitions of the current version, isolated from later writes."""
        version = self.version()
        folders = [
            f
            for f in version.folders
            if partitions is None or parse_partition(f) in partitions
        ]
        return self.read_folders(folders, version.dropped_files)

    def read_folders(
        self,
        folders: Sequence[str],
        excluded_files: Sequence[str] = (),
        **extra_columns: Column,
    ) -> DataFrame:
        """Read folders or files, skipping ``excluded_files`` and adding ``extra_columns``."""
        if not folders:
            empty_df = self._conformed(self.spark.range(0).select())
            return empty_df.withColumns(
                dict.fromkeys(extra_columns, lit(None).cast(TEXT))
            )
        base_path = f"{self.path}/data"
        reader = self.spark.read.schema(build_schema(self.schema, write=TEXT)).option(
            "basePath", base_path
        )
        rows = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        if excluded_files:
            rows = rows.where(
                f"NOT {build_in_predicate(ROW_FILE_PATH_EXPR, excluded_files)}"
            )
        return rows.select(
            *self.schema.names, *(expr.alias(c) for c, expr in extra_columns.items())
        )

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain files."""
        return {parse_partition(folder) for folder in self.version().folders}

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of ``rows``. They are dates, so there are few."""
        if self.partition_by is None:
            return set() if rows.isEmpty() else {None}
        dates = rows.select(self.partition_by).distinct()
        return {
            date
            for (date,) in dates.select(col(self.partition_by).cast("string")).collect()
        }

    def draft(self, rows: DataFrame, carried_over: DataFrame | None = None) -> "Draft":
        """Stage ``rows`` in the table's layout without committing them.

        ``carried_over`` holds additional rows read from this table and not shuffled since. They
        are written as is, which avoids shuffling and sorting large files for a few changes.
        """
        table = self.snapshot()
        rows = self._arranged(rows)
        if carried_over is not None:
            rows = self._conformed(carried_over).union(rows)
        return Draft(table, table._write(rows))

    def draft_as_they_lie(self, rows: DataFrame) -> "Draft":
        """Stage ``rows`` without a shuffle, for input that already has well-sized partitions."""
        table = dataclasses.replace(self.snapshot(), rows_to_write=rows.count())
        return Draft(table, table._write(self._conformed(rows)))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.draft(rows).replace_all()

    def append(self, rows: DataFrame, **progress: int) -> None:
        """Append ``rows`` without rewriting existing files."""
        self.draft(rows).append(**progress)

    def replace_partitions(
        self, rows: DataFrame, also: Collection[Partition] = (), **progress: int
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``also``."""
        self.draft(rows).replace_partitions(also, **progress)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Update or insert rows by key, rewriting only the affected partitions.

        A change that fails the ``keep`` predicate deletes its row instead. Keys must not move
        between partitions. ``changes`` is read more than once, so cache or checkpoint it.
        """
        table = self.snapshot()
        rows = changes if keep is None else changes.where(keep)
        existing_partitions = table.partitions()
        affected_partitions = (
            existing_partitions & table.partitions_of(changes)
            if existing_partitions
            else set()
        )
        if affected_partitions:
            unchanged = null_safe_join(
                table.read(affected_partitions),
                changes.select(*keys),
                keys,
                "left_anti",
            )
            rows = unchanged.union(table._conformed(rows))
        table.replace_partitions(rows, affected_partitions)

    def publish(self, version: Version) -> None:
        """Commit ``version``. Raise ``FileExistsError`` unless it is newer than the latest one."""
        if self._latest_number() >= version.number:
            raise FileExistsError(f"{self.path} was changed by another job")
        manifest = dataclasses.asdict(version.but(published_at=time.time()))
        files.create_json(self.spark, self.version_file(version.number), manifest)

    def admitting(self, draft: "Draft", version: Version) -> Version:
        """Return the version to commit for ``draft``. Subclasses can override this to adjust it."""
        return version

    @property
    def _partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _latest_number(self) -> int:
        for prefix in reversed(files.names(self.spark, f"{self.path}/versions")):
            if name := files.get_last_name(
                self.spark, f"{self.path}/versions/{prefix}", "*.json"
            ):
                return int(prefix + name.removesuffix(".json"))
        return 0

    def _conformed(self, rows: DataFrame) -> DataFrame:
        exprs = dict.fromkeys(self.schema.names, "NULL") | {
            c: f"`{c}`" for c in rows.columns
        }
        dtypes = {column.name: column.dataType.simpleString() for column in self.schema}
        return rows.selectExpr(
            *(f"cast({exprs[c]} AS {dtypes[c]}) AS `{c}`" for c in dtypes)
        )

    def _clusters(self) -> list[Column]:
        """Return the clustering expressions that precede the sort columns within a partition."""
        return []

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Cluster and sort rows. Rebalancing splits skewed partitions and coalesces small ones."""
        cluster_columns = {
            f"cluster_{i}": expr for i, expr in enumerate(self._clusters())
        }
        shuffle_keys = [*self._partition_columns, *cluster_columns]
        rows = (
            self._conformed(rows)
            .withColumns(cluster_columns)
            .hint("rebalance", *shuffle_keys)
        )
        if self.sort_by:
            rows = rows.sortWithinPartitions(*shuffle_keys, *self.sort_by)
        return rows.select(self.schema.names)

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to a new folder and return the relative paths of its data folders."""
        write_folder = f"write={uuid.uuid4().hex}"
        target = f"{self.path}/data/{write_folder}"
        writer = (self.derive(rows) if self.derive else rows).write
        writer = writer.option("parquet.block.row.count.limit", self._block_rows())
        with configured(rows.sparkSession, self._task_size()):
            writer.partitionBy(*self._partition_columns).parquet(target)
        files.register_created_path(target)
        if self.partition_by is None:
            return [write_folder]
        partitions = files.names(self.spark, target, f"{self.partition_by}=*")
        return [f"{write_folder}/{name}" for name in partitions]

    def _block_rows(self) -> int:
        return _clamp(_BLOCK_ROW_BOUNDS, self.partition_rows / _TARGET_BLOCK_COUNT)

    def _task_size(self) -> dict[str, str]:
        """Return the Spark settings that control task size for a write.

        Scans are split too, since the writer sorts even unshuffled rows by partition. The file
        open cost scales with the task size; otherwise a scan would pack large files together.
        """
        cores = self.spark.sparkContext.defaultParallelism
        task_bytes = _clamp(
            _TASK_BYTES, self.rows_to_write * _SHUFFLED_ROW_BYTES / cores
        )
        return get_parallelism_settings(self.spark, self.rows_to_write) | {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
            "spark.sql.files.openCostInBytes": str(task_bytes // _FILES_PER_TASK),
        }


@dataclass(frozen=True)
class Draft:
    """A staged write whose folders are invisible to readers until committed."""

    table: Table
    folders: list[str]

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.read_folders(self.folders)

    def split_off(self, partition: Partition) -> tuple[DataFrame, "Draft"]:
        """Return the rows of ``partition`` and a draft of the remaining partitions."""
        matching = [
            folder for folder in self.folders if parse_partition(folder) == partition
        ]
        remaining = [folder for folder in self.folders if folder not in matching]
        return self.table.read_folders(matching), Draft(self.table, remaining)

    def replace_all(self) -> None:
        """Commit the draft as a full overwrite of the table."""
        self.table.publish(self.table.version().replaced_by(self.folders))

    def append(self, **progress: int) -> None:
        """Commit the draft as an append to the table."""
        self._publish_beside(self.table.version().folders, progress)

    def replace_partitions(
        self, also: Collection[Partition] = (), **progress: int
    ) -> None:
        """Commit the draft, overwriting its partitions and clearing any others in ``also``."""
        replaced = {parse_partition(folder) for folder in self.folders} | set(also)
        current_folders = self.table.version().folders
        self._publish_beside(
            [f for f in current_folders if parse_partition(f) not in replaced], progress
        )

    def _publish_beside(
        self, retained_folders: list[str], progress: Mapping[str, int]
    ) -> None:
        version = self.table.version().followed_by(
            retained_folders + self.folders, progress
        )
        self.table.publish(self.table.admitting(self, version))


def parse_partition(folder: str) -> Partition:
    """Parse the partition value from a folder path in a manifest."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else value


def folder_of(file: str) -> str:
    """Return the parent folder of a file path in a manifest."""
    return file.rpartition("/")[0]


def build_in_predicate(expr: str, names: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over folder or file names, which must not need escaping."""
    literals = ", ".join(f"'{name}'" for name in names)
    return f"({expr} IN ({literals}))" if literals else "false"


def _clamp(bounds: tuple[int, int], value: float) -> int:
    lower, upper = bounds
    return int(min(max(value, lower), upper))
