"""Storage layout for a deployment's job outputs and state."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.session import unique_work_folder
from tillbook.sources.sales_table import SalesTable, sales_table
from tillbook.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables, CSV exports and job state under one ``root`` accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty, temporary warehouse in the session's shared folder."""
        return cls(spark, unique_work_folder(spark, "warehouse"))

    @property
    def sales(self) -> SalesTable:
        """The sales table."""
        return sales_table(self.spark, f"{self.root}/tables/sales")

    def loaded_sales(self) -> SalesTable:
        """Return the sales table. Raise if it was never loaded, so a wrong path fails fast."""
        if not self.sales.version().number:
            raise FileNotFoundError(
                f"no sales table has been loaded at {self.sales.path}"
            )
        return self.sales

    @property
    def cleaned_csv(self) -> str:
        """The CSV output folder for cleaned transactions."""
        return f"{self.root}/cleaned_csv"

    @property
    def drafts(self) -> str:
        """The staging folder for reports, so dashboards never import a partially written file."""
        return f"{self.root}/drafts"

    def table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return a table other than sales, with the schema declared by the job that owns it."""
        return Table(self.spark, f"{self.root}/tables/{name}", schema, partition_by)

    def report_file(self, name: str) -> str:
        """Return the path of a dashboard report's CSV file."""
        return f"{self.root}/reports/{name}.csv"

    def state(self, job: str) -> str:
        """Return the checkpoint folder of a resumable job."""
        return f"{self.root}/state/{job}"
