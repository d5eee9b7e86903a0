"""Customer queries: repeat purchases, RFM segments and cohorts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import cast_decimals_to_double
from tillwise.queries import settings
from tillwise.reports import buyers, cohorts, estimates, rfm
from tillwise.scratch import materialize
from tillwise.sources.store import read_shop
from tillwise.sources.tables import TableFolder


def repeat_purchase_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the share of buyers who ordered more than once."""
    return cast_decimals_to_double(
        buyers.repeat_purchase_rate(read_shop(spark, store_dir))
    )


def repeat_buyer_split(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare repeat buyers with one-time buyers."""
    return cast_decimals_to_double(
        buyers.repeat_buyer_split(read_shop(spark, store_dir))
    )


def order_frequency_distribution(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count buyers by number of completed orders."""
    return buyers.order_frequency_distribution(read_shop(spark, store_dir))


def monthly_buyer_movement(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count new, retained, won-back and lapsed buyers per month."""
    return cast_decimals_to_double(
        buyers.monthly_buyer_movement(read_shop(spark, store_dir))
    )


def purchase_gaps(
    spark: SparkSession, store_dir: str, as_of: date = settings.AS_OF
) -> DataFrame:
    """Return each repeat buyer's typical purchase interval and whether a purchase is overdue."""
    return buyers.purchase_gaps(read_shop(spark, store_dir), as_of)


def rolling_active_buyers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count distinct buyers per day and over trailing 30 and 90 day windows."""
    return buyers.rolling_active_buyers(read_shop(spark, store_dir))


def second_order_survival(
    spark: SparkSession, store_dir: str, as_of: date = settings.AS_OF
) -> DataFrame:
    """Return the survival curve for buyers' time to second order."""
    return buyers.second_order_survival(read_shop(spark, store_dir), as_of)


def rfm_segments(
    spark: SparkSession, store_dir: str, as_of: date = settings.AS_OF
) -> DataFrame:
    """Return each buyer's recency, frequency and spend, with quartile scores and a segment."""
    return cast_decimals_to_double(rfm.rfm_segments(read_shop(spark, store_dir), as_of))


def rfm_segment_summary(
    spark: SparkSession, store_dir: str, as_of: date = settings.AS_OF
) -> DataFrame:
    """Return the size and mean measures of each RFM segment."""
    segments = rfm.score_buyers(rfm.rfm_measures(read_shop(spark, store_dir), as_of))
    return cast_decimals_to_double(rfm.rfm_segment_summary(segments))


def rfm_label(
    spark: SparkSession, store_dir: str, as_of: date = settings.AS_OF
) -> DataFrame:
    """Return the segment label, buyer count and spend for each combination of RFM scores."""
    segments = rfm.score_buyers(rfm.rfm_measures(read_shop(spark, store_dir), as_of))
    return cast_decimals_to_double(rfm.rfm_score_grid(segments))


def rfm_segment_migration(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return buyer transitions between RFM segments over the last six months."""
    shop = read_shop(spark, store_dir)
    return cast_decimals_to_double(
        rfm.rfm_segment_migration(shop, settings.HALF_YEAR_START, settings.AS_OF)
    )


def approx_rfm_scores(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.AS_OF,
) -> DataFrame:
    """Compute RFM scores from approximate quartiles, saving ``cut_points`` to score new buyers."""
    catalog = TableFolder(spark, settings.resolve_output_folder(spark, output_dir))
    measures = materialize(rfm.rfm_measures(read_shop(spark, store_dir), as_of))
    cut_points = catalog.save("cut_points", estimates.rfm_cut_points(measures))
    return cast_decimals_to_double(estimates.score_by_cut_points(measures, cut_points))


def customer_spend_deciles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Group buyers into spend deciles and return the revenue of each decile."""
    return cast_decimals_to_double(
        rfm.customer_spend_deciles(read_shop(spark, store_dir))
    )


def cohort_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count active buyers per monthly signup cohort in each of its first twelve months."""
    return cast_decimals_to_double(
        cohorts.cohort_retention(read_shop(spark, store_dir))
    )


def cohort_matrix(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pivot cohort retention to one column per month since signup."""
    retention = cohorts.cohort_retention(read_shop(spark, store_dir))
    return cast_decimals_to_double(cohorts.cohort_matrix(retention))


def signup_cohort_conversion(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return cohort retention relative to all signups, with the number of converted customers."""
    shop = read_shop(spark, store_dir)
    return cast_decimals_to_double(
        cohorts.signup_cohort_conversion(shop, settings.LAST_DAY)
    )


def first_order_cohort_value(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return cumulative revenue per buyer by month of first purchase."""
    return cast_decimals_to_double(
        cohorts.first_order_cohort_value(read_shop(spark, store_dir))
    )
