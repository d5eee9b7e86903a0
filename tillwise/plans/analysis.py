"""Standard analysis job: publish all reports atomically and extract their key findings."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when

from tillwise import scratch
from tillwise.functions.columns import total
from tillwise.model import Shop
from tillwise.operators.frames import union_by_name
from tillwise.reports import buyers, cohorts, products, revenue, rfm, sales
from tillwise.session import run_concurrently
from tillwise.sources.store import read_shop
from tillwise.sources.tables import TableFolder, TableWrite

CORE_REPORTS = (
    "monthly_revenue_growth",
    "top_products_by_revenue",
    "top_products_by_margin",
    "revenue_by_region",
    "revenue_by_category",
    "rfm_segments",
    "cohort_retention",
    "repeat_purchase_rate",
)

# Findings taken from a report's top row, as (report, label column, measure column).
_TOP_FINDING_SPECS = {
    "best_growth_month": ("monthly_revenue_growth", "year_month", "mom_growth_pct"),
    "top_product": ("top_products_by_revenue", "product_id", "total_revenue"),
    "top_region": ("revenue_by_region", "region", "total_revenue"),
    "top_category": ("revenue_by_category", "category", "total_revenue"),
    "top_margin_product": ("top_products_by_margin", "product_id", "margin_pct"),
}


def run_analysis(
    spark: SparkSession, store_dir: str, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Validate the store's schema, publish all thirteen reports and return the key findings."""
    catalog = TableFolder(spark, output_dir)
    publish_reports(read_shop(spark, store_dir, verify=True), catalog, as_of)
    return key_findings(catalog)


def publish_reports(
    shop: Shop,
    catalog: TableFolder,
    as_of: date | None = None,
    names: Sequence[str] | None = None,
    **notes,
) -> None:
    """Atomically overwrite the named reports (all of them by default)."""
    shared = (
        sales.sold_orders(shop),
        sales.product_sales(shop),
        buyers.buyers_by_order_count(shop),
    )
    with scratch.scope(shop.spark), _cached(*shared):
        reports = _build_reports(shop, as_of)
        catalog.publish(
            *(TableWrite(name, reports[name]) for name in names or reports), **notes
        )


@contextmanager
def _cached(*shared: DataFrame) -> Iterator[None]:
    """Cache DataFrames within the context so that reports with a matching subplan reuse them."""
    for df in shared:
        df.persist()
    try:
        yield
    finally:
        for df in shared:
            df.unpersist()


def _build_reports(shop: Shop, as_of: date | None) -> dict[str, DataFrame]:
    monthly, retention, segments = run_concurrently(
        shop.spark,
        lambda: scratch.materialize(revenue.monthly_revenue_growth(shop)),
        lambda: scratch.materialize(cohorts.cohort_retention(shop)),
        lambda: rfm.rfm_segments(shop, as_of),
    )
    buyer_counts = buyers.buyers_by_order_count(shop)
    return {
        "revenue_by_category": revenue.revenue_by_category(shop),
        "revenue_by_region": revenue.revenue_by_region(shop),
        "top_products_by_revenue": products.top_products_by_revenue(shop),
        "top_products_by_margin": products.top_products_by_margin(shop),
        "rfm_segments": segments.orderBy(desc("rfm_total"), "customer_id"),
        "rfm_segment_summary": rfm.rfm_segment_summary(segments),
        "repeat_purchase_rate": buyers.repeat_purchase_rate(shop, buyer_counts),
        "repeat_buyer_split": buyers.repeat_buyer_split(shop, buyer_counts),
        "order_frequency_distribution": buyers.order_frequency_distribution(shop),
        "monthly_revenue_growth": monthly,
        "monthly_trend_flags": revenue.monthly_trend_flags(monthly),
        "cohort_retention": retention,
        "cohort_matrix": cohorts.cohort_matrix(retention),
    }


def key_findings(catalog: TableFolder) -> DataFrame:
    """Return nine key metrics from the published reports as ``(finding, label, value)`` rows."""

    def build_finding(
        name: str, report: str, value: Column, label: Column | None = None
    ) -> DataFrame:
        return catalog.read(report).agg(
            lit(name).alias("finding"),
            lit(label).cast("string").alias("label"),
            value.cast("double").alias("value"),
        )

    def build_top_finding(
        name: str, report: str, label: str, measure: str
    ) -> DataFrame:
        sort_key = struct(-col(measure), col(label).isNull(), col(label).alias("label"))
        top_row = F.min(when(col(measure).isNotNull(), sort_key))
        return build_finding(name, report, F.max(measure), top_row["label"])

    disengaged = when(
        col("rfm_segment").isin(*rfm.DISENGAGED_SEGMENTS), col("customers")
    )
    findings = [
        build_finding("months_covered", "monthly_revenue_growth", count("*")),
        build_finding(
            "total_revenue", "monthly_revenue_growth", total("monthly_revenue")
        ),
        build_finding("disengaged_customers", "rfm_segment_summary", total(disengaged)),
        build_finding(
            "repeat_rate", "repeat_purchase_rate", F.max("repeat_purchase_rate_pct")
        ),
        *(build_top_finding(name, *spec) for name, spec in _TOP_FINDING_SPECS.items()),
    ]
    return union_by_name(findings)
