"""The five data marts, stored as folders of CSV files with headers for marketing and the dashboard."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_first, asc_nulls_last, desc

from tillroll.errors import IncompleteMartsError, NoDataError
from tillroll.sources import files
from tillroll.sources.schemas import CSV_QUOTING
from tillroll.sources.tables import create_empty_df

# Preserve whitespace so that strings round-trip: " 7" and "7" are different customer IDs.
_CSV_OPTIONS = {
    **CSV_QUOTING,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null sentinel that never occurs in the data, an unquoted empty field reads as null and a quoted one as "".
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path``. Sort order is preserved when the part files are read in name order."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


@dataclass(frozen=True)
class Mart:
    """A mart definition: folder name, schema, monetary column and optional sort order."""

    name: str
    schema: str
    money: str
    order: Callable[[], list[Column]] | None = None

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    def path(self, root: str) -> str:
        return f"{root}/{self.name}"

    def write(self, df: DataFrame, root: str) -> DataFrame:
        """Overwrite the mart under ``root`` and read it back."""
        df = df.select(*self.columns)
        write_csv(df.orderBy(*self.order()) if self.order else df, self.path(root))
        return self.read(df.sparkSession, root)

    def read(self, spark: SparkSession, root: str, required: bool = False) -> DataFrame:
        """Read the mart's CSV files. If there are none, return an empty DataFrame, or raise if ``required``."""
        if files.exists(spark, f"{self.path(root)}/*.csv"):
            reader = spark.read.schema(self.schema).options(
                **_READ_OPTIONS, pathGlobFilter="*.csv"
            )
            return reader.csv(self.path(root))
        if required:
            raise NoDataError(f"The {self.name} mart has no file in {self.path(root)}")
        return create_empty_df(spark, self.schema)


CUSTOMER_SEGMENTS = Mart(
    "customer_segments",
    "CustomerID string, cluster int, segment string, recency double, frequency bigint, monetary double, "
    "avg_basket_value double, product_variety bigint, country string",
    money="monetary",
)
MONTHLY_REVENUE = Mart(
    "monthly_revenue",
    "month string, revenue_GBP double, invoices bigint, customers bigint",
    money="revenue_GBP",
    order=lambda: [asc_nulls_first("month")],
)
COUNTRY_REVENUE = Mart(
    "country_revenue",
    "Country string, revenue_GBP double, customers bigint",
    money="revenue_GBP",
    order=lambda: [desc("revenue_GBP"), asc_nulls_last("Country")],
)
SEGMENT_SUMMARY = Mart(
    "segment_summary",
    "segment string, customers bigint, total_GBP double, avg_spend_GBP double, avg_recency_days double",
    money="total_GBP",
    order=lambda: [desc("total_GBP"), asc("segment")],
)
TOP_PRODUCTS = Mart(
    "top_products",
    "StockCode string, Description string, revenue_GBP double, units_sold double",
    money="revenue_GBP",
    order=lambda: [
        desc("revenue_GBP"),
        asc_nulls_last("StockCode"),
        asc_nulls_last("Description"),
    ],
)
MARTS = (
    CUSTOMER_SEGMENTS,
    MONTHLY_REVENUE,
    COUNTRY_REVENUE,
    SEGMENT_SUMMARY,
    TOP_PRODUCTS,
)
# Marker file next to the marts. It holds the ID of the run overwriting them and is emptied on completion.
OPEN_RUN_MARKER = "_OPEN_RUN"


def open_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Mark the marts under ``root`` as incomplete. Reads are rejected until ``close_run``, even if the run fails."""
    files.write_text(spark, f"{root}/{OPEN_RUN_MARKER}", run_id)


def close_run(spark: SparkSession, root: str) -> None:
    files.write_text(spark, f"{root}/{OPEN_RUN_MARKER}")


def read_marts(
    spark: SparkSession,
    root: str,
    marts: Iterable[Mart] = MARTS,
    required: bool = False,
) -> dict[Mart, DataFrame]:
    """Read the marts under ``root``, raising if a run is incomplete. Missing marts are empty unless ``required``."""
    if files.has_content(spark, f"{root}/{OPEN_RUN_MARKER}"):
        raise IncompleteMartsError(
            f"The run named in {root}/{OPEN_RUN_MARKER} has not finished writing the marts"
        )
    return {mart: mart.read(spark, root, required) for mart in marts}
