"""The main pipeline: build the five marts and a business report from the CSV export."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, desc, lit

from tillroll.functions.rules import line_checks
from tillroll.operators.cleaning import clean_lines_from_tally, tally_lines
from tillroll.operators.clusters import cluster_profile, top_customers_per_cluster
from tillroll.operators.customers import FEATURE_COLUMNS, RFM, top_customers
from tillroll.operators.distributions import rfm_statistics
from tillroll.operators.losses import cleaning_report
from tillroll.operators.profiling import schema_report
from tillroll.operators.ranking import top_n
from tillroll.operators.retention import at_risk_customers
from tillroll.operators.segments import revenue_shares
from tillroll.plans.report import render_sections
from tillroll.plans.sales import Sales
from tillroll.settings import Settings
from tillroll.sources import files
from tillroll.sources.export import EXPORT_ENCODING, preview_export, read_export
from tillroll.sources.marts import (
    COUNTRY_REVENUE,
    MONTHLY_REVENUE,
    SEGMENT_SUMMARY,
    Mart,
    close_run,
    open_run,
)
from tillroll.sources.schemas import LINE_COLUMNS
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage preview: ``first`` holds the first rows, numbered by ``row_no``; ``rows`` is the total count."""

    first: DataFrame
    rows: Column


@dataclass(frozen=True)
class SegmentationResult:
    """The marts and report written by a run, plus a preview of each stage."""

    marts: dict[Mart, DataFrame]
    report: str
    stages: dict[str, Stage]

    def inspection(self) -> DataFrame:
        """Union all stage previews into one DataFrame. Raw records and their schema are array columns."""
        raw_df = self.stages["raw"].first
        schema = lit([" ".join(field) for field in raw_df.select(*LINE_COLUMNS).dtypes])
        records = raw_df.select(
            "row_no", schema.alias("raw_schema"), array(*LINE_COLUMNS).alias("record")
        )
        previews = [
            (records if name == "raw" else stage.first).withColumns(
                {"stage": lit(name), "stage_rows": stage.rows}
            )
            for name, stage in self.stages.items()
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), previews
        ).select(
            "stage",
            "row_no",
            "stage_rows",
            "raw_schema",
            "record",
            *FEATURE_COLUMNS,
            "cluster",
            "segment",
        )


def register_views(sales: Sales) -> None:
    """Register the labelled ``customers`` and the clean ``transactions`` as temporary views."""
    sales.clustered.createOrReplaceTempView("customers")
    sales.lines.createOrReplaceTempView("transactions")


def _summarise_row_counts(line_counts: DataFrame, sales: Sales) -> DataFrame:
    loaded_count = line_counts.agg(F.sum("copies")).scalar()
    stage_dfs = (sales.lines, sales.features, sales.clustered)
    clean_count, feature_row_count, clustered_count = (
        df.agg(count("*")).scalar() for df in stage_dfs
    )
    return sales.orders.agg(count_distinct("CustomerID").alias("customers")).select(
        loaded_count.alias("rows_loaded"),
        clean_count.alias("rows_kept"),
        (loaded_count - clean_count).alias("rows_removed"),
        "customers",
        feature_row_count.alias("with_features"),
        clustered_count.alias("clustered"),
        sales.as_of.cast("string").alias("as_of"),
    )


def _build_stage_previews(
    raw_preview: DataFrame, line_counts: DataFrame, sales: Sales
) -> dict[str, Stage]:
    def preview_customers(customers: DataFrame, limit: int) -> Stage:
        preview = top_n(customers, ["CustomerID"], limit).withColumnRenamed(
            "rank_no", "row_no"
        )
        return Stage(preview, customers.agg(count("*")).scalar())

    return {
        "raw": Stage(raw_preview, line_counts.agg(F.sum("copies")).scalar()),
        "rfm": preview_customers(sales.features.select("CustomerID", *RFM), 8),
        "features": preview_customers(sales.features, 5),
        "labelled": preview_customers(
            sales.clustered.select("CustomerID", "cluster", "segment", *RFM), 15
        ),
    }


def _report_sections(
    line_counts: DataFrame, sales: Sales, marts: dict[Mart, DataFrame]
) -> dict[str, DataFrame]:
    return {
        "Cleaning": _summarise_row_counts(line_counts, sales),
        "Rows removed, by rule": cleaning_report(line_counts).select(
            *line_checks(), "duplicates"
        ),
        "Recency, frequency and spend": rfm_statistics(sales.features),
        "Monthly revenue": marts[MONTHLY_REVENUE].orderBy(*MONTHLY_REVENUE.order()),
        "Top customers": top_customers(sales.features),
        "Top countries": top_n(marts[COUNTRY_REVENUE], COUNTRY_REVENUE.order(), 10),
        "Clusters": cluster_profile(sales.clustered).orderBy("cluster"),
        "Segments": marts[SEGMENT_SUMMARY].orderBy(desc("avg_spend_GBP"), "segment"),
        "Top spenders per cluster": top_customers_per_cluster(sales.clustered).orderBy(
            "cluster", "rank_no"
        ),
        "Shares of customers and revenue": revenue_shares(sales.clustered).orderBy(
            *SEGMENT_SUMMARY.order()
        ),
        "Valuable customers at risk": at_risk_customers(
            sales.features, rule=sales.settings.lapsed
        ),
    }


def run_segmentation(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    encoding: str = EXPORT_ENCODING,
) -> SegmentationResult:
    """Load, clean, profile, cluster and label; overwrite the marts and ``report.txt`` under ``output_dir``.

    The report ends with the raw schema and a preview of each stage. Raises NoDataError if no lines or
    no dates remain after cleaning, leaving the existing marts unchanged.
    """
    line_counts = materialize(
        tally_lines(read_export(spark, export_dir, encoding), settings.cleaning),
        "tally",
    )
    sales = Sales(clean_lines_from_tally(line_counts), settings)
    open_run(spark, output_dir, spark.sparkContext.applicationId)
    marts = sales.write_marts(output_dir)
    close_run(spark, output_dir)
    register_views(sales)
    stages = _build_stage_previews(
        preview_export(spark, export_dir, encoding=encoding), line_counts, sales
    )
    sections = _report_sections(line_counts, sales, marts) | {
        "Raw schema": schema_report(stages["raw"].first.drop("row_no"))
    }
    report = render_sections(
        spark,
        sections
        | {f"First rows: {name}": stage.first for name, stage in stages.items()},
    )
    files.write_text(spark, f"{output_dir}/report.txt", report)
    log.info("Wrote %d marts and report.txt to %s", len(marts), output_dir)
    return SegmentationResult(marts, report, stages)
