"""Schema, storage layout and correction handling for the sales table.

The table is partitioned by month, so date filters can prune partitions. Each month is split into
many row groups, which filters can skip using Parquet statistics and dictionaries, much like an
index in a relational database. Rows are sorted by city and branch. From about 50,000 rows a month
there are enough row groups to cluster by payment method and category first, which enables data
skipping on those columns too.

Corrections are committed with the table version and maintain one invariant: until the next full
load, a corrected invoice has only the row from its latest correction, or none if it was voided,
regardless of what else is loaded. New corrections are *pending*: they are stored separately and
merged on read, so the cost of committing them depends only on their own size. ``settle`` later
merges them into the affected data files. *Settled* corrections are retained so that they take
precedence over older corrections and reloaded rows.
"""

import dataclasses
import datetime
from collections.abc import Collection
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from tillbook.functions.dates import month_start
from tillbook.operators.cleaning import with_amounts
from tillbook.operators.corrections import (
    filter_newer_corrections,
    get_replacement_rows,
    get_latest_corrections,
)
from tillbook.operators.joins import find_common_keys, key_join_parallelism
from tillbook.operators.sizing import (
    SizedDataFrame,
    broadcast_if_small,
    checkpoint_and_measure,
)
from tillbook.schema import CORRECTION, DATE, TIMESTAMP, SALE, TEXT, LONG, build_schema
from tillbook.session import reliable_checkpoint
from tillbook.sources import files
from tillbook.sources.catalog import validate_table_name, update_catalog_view
from tillbook.sources.tables import (
    ROW_FILE_PATH_EXPR,
    Draft,
    Partition,
    Table,
    Version,
    folder_of,
    parse_partition,
)

# Values of the ``source`` column. ``source_id`` identifies the row's file, correction or message.
SOURCE_LEDGER = "ledger"
SOURCE_EXPORT = "export"
SOURCE_FILE = "file"
SOURCE_CORRECTION = "correction"
SOURCE_TILL = "till"

STORED_SALE = build_schema(
    SALE, source=TEXT, source_id=LONG, received_at=TIMESTAMP, sales_month=DATE
)

PENDING_CORRECTIONS = "pending_corrections"
SETTLED_CORRECTIONS = "settled_corrections"

# These limits keep the pending invoice IDs small enough for Spark to broadcast on every read.
MAX_PENDING_BATCHES = 500
MAX_PENDING_CORRECTIONS = 1_000_000

_SORT_ORDER = ("city", "branch", "category", "payment_method")

# Row groups needed per category bucket for payment method and city filters to skip any data.
_BLOCKS_PER_BUCKET = 16
_CATEGORY_BUCKETS = (3, 64)


class SalesTable(Table):
    """A sales table that keeps corrections applied across reads and writes."""

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read current sales with all corrections applied, optionally for selected months."""
        table = self.snapshot()
        stored = Table.read(table, partitions)
        if not table.correction_folders(PENDING_CORRECTIONS):
            return stored
        pending = table._corrections(PENDING_CORRECTIONS)
        replacements = table._replacements(pending)
        if partitions is not None:
            replacements = replacements.where(
                _in_months(col("sales_month"), partitions)
            )
        unchanged = stored.join(pending.select("invoice_id"), "invoice_id", "left_anti")
        return unchanged.unionByName(replacements)

    def correction_folders(self, state: str) -> list[str]:
        """Return the folders for ``PENDING_CORRECTIONS`` or ``SETTLED_CORRECTIONS``."""
        return self.version().attached.get(state, [])

    def with_corrections(self, corrections: DataFrame) -> Self:
        """Return a snapshot that stages, as pending, the corrections newer than all known ones.

        They become visible to other readers when the snapshot is committed, alone or with a load.
        """
        table = self.snapshot()
        latest = reliable_checkpoint(get_latest_corrections(corrections))
        if table.correction_folders(PENDING_CORRECTIONS) or table.correction_folders(
            SETTLED_CORRECTIONS
        ):
            latest = reliable_checkpoint(
                filter_newer_corrections(
                    latest, table._corrections(PENDING_CORRECTIONS, SETTLED_CORRECTIONS)
                )
            )
        return dataclasses.replace(
            table, pinned=table._with_pending(table.version(), latest)
        )

    def correct(self, corrections: DataFrame) -> None:
        """Commit corrections without rewriting stored sales. This operation is idempotent."""
        snapshot = self.snapshot()
        new_version = snapshot.with_corrections(corrections).version()
        if new_version != snapshot.version():
            self.publish(new_version.followed_by(new_version.folders))

    def needs_settling(self) -> bool:
        """Return whether enough corrections are pending to slow down reads."""
        batch_count = len(self.correction_folders(PENDING_CORRECTIONS))
        return batch_count > MAX_PENDING_BATCHES or (
            batch_count > 0
            and self._corrections(PENDING_CORRECTIONS).count() > MAX_PENDING_CORRECTIONS
        )

    def settle(self) -> int:
        """Merge pending corrections into the data files and return the number of files rewritten.

        Query results are unchanged, but reads no longer have to apply those corrections.
        """
        table = self.snapshot()
        if not table.correction_folders(PENDING_CORRECTIONS):
            return 0
        base_version = table.version()
        latest = get_latest_corrections(table._corrections(PENDING_CORRECTIONS))
        settled = table._correction_store().draft(latest)
        invoices = checkpoint_and_measure(settled.read().select("invoice_id"))
        affected_files = table._files_with(invoices)

        stored = table.read_folders(affected_files)
        replacements = table._replacements(settled.read())
        unchanged = stored.join(invoices.for_join(), "invoice_id", "left_anti")
        sized_table = table.measured_for(stored.unionByName(replacements))
        if invoices.is_small:
            rewritten = sized_table.draft(replacements, carried_over=unchanged)
        else:
            rewritten = sized_table.draft(unchanged.unionByName(replacements))
        pruned_version = base_version.but(
            dropped_files=base_version.dropped_files + affected_files,
            attached={
                SETTLED_CORRECTIONS: table.correction_folders(SETTLED_CORRECTIONS)
                + settled.folders
            },
        )
        table.publish(
            pruned_version.followed_by(
                table._folders_in_use(pruned_version) + rewritten.folders
            )
        )
        return len(affected_files)

    def share_as(self, name: str) -> None:
        """Register the table as a SQL catalog view that is updated on every later commit."""
        current = self.version()
        self.publish(
            current.followed_by(current.folders).but(
                catalog_name=validate_table_name(name)
            )
        )

    def publish(self, version: Version) -> None:
        """Commit ``version``, then update the table's catalog view if it has one."""
        super().publish(version)
        if version.catalog_name:
            update_catalog_view(
                self, version, version.attached.get(PENDING_CORRECTIONS, [])
            )

    def admitting(self, draft: Draft, version: Version) -> Version:
        """Mark settled corrections as pending if a load reintroduces or removes their rows."""
        if not self.correction_folders(SETTLED_CORRECTIONS):
            return version
        corrections = self._corrections(PENDING_CORRECTIONS, SETTLED_CORRECTIONS)
        replaced_months = {
            parse_partition(f)
            for f in set(self.version().folders) - set(version.folders)
        }
        removed = corrections.where(
            ~col("is_void") & _in_months(month_start("sale_date"), replaced_months)
        )
        reloaded_ids = find_common_keys(corrections, draft.read(), "invoice_id")
        invoices = broadcast_if_small(reloaded_ids.union(removed.select("invoice_id")))
        affected = corrections.join(invoices, "invoice_id", "left_semi")
        return self._with_pending(
            version, reliable_checkpoint(get_latest_corrections(affected))
        )

    def _files_with(self, invoices: SizedDataFrame) -> list[str]:
        """Return the data files that contain any of ``invoices``.

        Only invoice IDs are scanned, and only from row groups that overlap the ID range. File
        names and duplicate rows compress to almost nothing in a shuffle but are sorted at full
        size, so the shuffle join sets its parallelism by row count and deduplicates first.
        """
        invoice_id = col("invoice_id")
        version = self.version()
        in_range = invoice_id.between(
            *invoices.rows.agg(F.min(invoice_id), F.max(invoice_id)).first()
        )
        rows = self.read_folders(
            version.folders, version.dropped_files, file=expr(ROW_FILE_PATH_EXPR)
        )
        invoice_files = rows.where(in_range).select("invoice_id", "file")
        if invoices.is_small:
            return _find_files_with_invoices(invoice_files, invoices.for_join())
        with key_join_parallelism(invoice_files, invoices.rows, "invoice_id"):
            return _find_files_with_invoices(invoice_files.distinct(), invoices.rows)

    def _folders_in_use(self, version: Version) -> list[str]:
        dropped = set(version.dropped_files)
        obsolete_folders = {
            f for f in set(map(folder_of, dropped)) if self._files_in(f) <= dropped
        }
        return [folder for folder in version.folders if folder not in obsolete_folders]

    def _files_in(self, folder: str) -> set[str]:
        names = files.names(self.spark, f"{self.path}/data/{folder}", "part-*")
        return {f"{folder}/{name}" for name in names}

    def _with_pending(self, version: Version, corrections: DataFrame) -> Version:
        if corrections.isEmpty():
            return version
        folders = (
            self.correction_folders(PENDING_CORRECTIONS)
            + self._correction_store().draft(corrections).folders
        )
        return version.but(attached=version.attached | {PENDING_CORRECTIONS: folders})

    def _correction_store(self) -> Table:
        return Table(
            self.spark, self.path, CORRECTION, sort_by=["invoice_id"], pinned=Version()
        )

    def _corrections(self, *states: str) -> DataFrame:
        folders = [
            folder for state in states for folder in self.correction_folders(state)
        ]
        return self._correction_store().read_folders(folders)

    def _replacements(self, corrections: DataFrame) -> DataFrame:
        rows = get_replacement_rows(get_latest_corrections(corrections))
        return self._conformed(for_storage(rows, SOURCE_CORRECTION, "correction_id"))

    def _clusters(self) -> list[Column]:
        min_buckets, max_buckets = _CATEGORY_BUCKETS
        bucket_count = int(
            min(
                self.partition_rows / self._block_rows() / _BLOCKS_PER_BUCKET,
                max_buckets,
            )
        )
        if bucket_count < min_buckets:
            return []
        return [col("payment_method"), pmod(xxhash64("category"), lit(bucket_count))]


def sales_table(spark: SparkSession, path: str) -> SalesTable:
    """Return the sales table at ``path``, whether or not it has been loaded yet."""
    return SalesTable(
        spark, path, STORED_SALE, "sales_month", _SORT_ORDER, derive=with_amounts
    )


def for_storage(
    sales: DataFrame, source: str, source_id: str | None = None
) -> DataFrame:
    """Add partition and lineage columns to typed sales. ``source_id`` names the ID column."""
    columns = {"source": lit(source), "sales_month": month_start("sale_date")}
    if source_id:
        columns["source_id"] = col(source_id)
    return sales.withColumns(columns)


def sold_between(first: datetime.date, last: datetime.date) -> Column:
    """Return an inclusive date range predicate for stored sales that also prunes partitions."""
    partition_filter = col("sales_month").between(first.replace(day=1), last)
    return partition_filter & col("sale_date").between(first, last)


def _find_files_with_invoices(
    invoice_files: DataFrame, invoices: DataFrame
) -> list[str]:
    matched = invoice_files.join(invoices, "invoice_id", "left_semi")
    return sorted(file for (file,) in matched.select("file").distinct().collect())


def _in_months(month: Column, months: Collection[Partition]) -> Column:
    return coalesce(month.cast(TEXT), lit("")).isin([name or "" for name in months])
