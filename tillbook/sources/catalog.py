"""Register the sales table in the catalog so SQL clients can query it without this library.

Two external tables expose the sales and correction files. The catalog name refers to a view that
filters them to the current version's files and is updated atomically.
"""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql.types import StructType

from tillbook.schema import CORRECTION, FIELDS, PROFIT, REVENUE, SALE
from tillbook.sources.tables import (
    ROW_FILE_PATH_EXPR,
    Table,
    Version,
    build_in_predicate,
    parse_partition,
)

_CORRECTED_SALES_SQL = """
    WITH pending AS (SELECT * FROM {corrections} WHERE {is_pending}),
    winners AS (
        SELECT inline(array(max_by(struct(*), struct(issued_at, correction_id))))
        FROM pending GROUP BY invoice_id
    )
    SELECT * FROM ({stored}) ANTI JOIN pending USING (invoice_id)
    UNION ALL
    SELECT {fields}, cast(unit_price * quantity AS {revenue}) AS total_revenue,
           cast(unit_price * quantity * profit_margin AS {profit}), trunc(sale_date, 'month')
    FROM winners WHERE NOT is_void
"""


def validate_table_name(name: str) -> str:
    """Return ``name`` if it has the form ``sales`` or ``retail.sales``, else raise ValueError."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", name, re.ASCII):
        raise ValueError(f"not a plain catalog name: {name!r}")
    return name


def update_catalog_view(
    table: Table, version: Version, correction_folders: Sequence[str]
) -> None:
    """Create or alter the view of a version's sales and ``sales_month``, applying corrections."""
    spark = table.spark
    view_name = validate_table_name(version.catalog_name)
    sales_table = _register_external_table(
        table, f"{view_name}_files", SALE, version.folders, by_month=True
    )
    active_partitions = [
        f"{_parse_write_id(folder)}{parse_partition(folder) or ''}"
        for folder in version.folders
    ]
    query = (
        f"SELECT {', '.join(SALE.names)}, sales_month FROM {sales_table} WHERE "
        + build_in_predicate(
            "concat_ws('', write, string(sales_month))", active_partitions
        )
        + f" AND NOT {build_in_predicate(ROW_FILE_PATH_EXPR, version.dropped_files)}"
    )
    if correction_folders:
        query = _CORRECTED_SALES_SQL.format(
            corrections=_register_external_table(
                table, f"{view_name}_corrections", CORRECTION, correction_folders
            ),
            is_pending=build_in_predicate(
                "write", map(_parse_write_id, correction_folders)
            ),
            stored=query,
            fields=", ".join(FIELDS),
            revenue=REVENUE.simpleString(),
            profit=PROFIT.simpleString(),
        )
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
    )


def _register_external_table(
    table: Table,
    prefix: str,
    schema: StructType,
    folders: Sequence[str],
    by_month: bool = False,
) -> str:
    """Register folders as external table partitions. Return the table name, unique per location."""
    name = f"{prefix}_{hashlib.sha256(table.path.encode()).hexdigest()[:8]}"
    location = f"{table.path}/data".replace("\\", "\\\\").replace("'", "\\'")
    partition_columns = "write string, sales_month date" if by_month else "write string"
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({partition_columns}) LOCATION '{location}'"
    )

    def build_partition_spec(folder: str) -> str:
        month = f"'{parse_partition(folder)}'" if parse_partition(folder) else "NULL"
        values = f"write = '{_parse_write_id(folder)}'" + (
            f", sales_month = {month}" if by_month else ""
        )
        return f"PARTITION ({values})"

    if folders:
        table.spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(build_partition_spec, folders))}"
        )
    return name


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix("write=")
