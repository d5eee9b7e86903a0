"""Queries for marketing campaigns and audits: audiences, schedules and random samples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import cast_decimals_to_double
from tillwise.operators.sampling import DEFAULT_SEED
from tillwise.queries import settings
from tillwise.reports import campaigns, estimates
from tillwise.scratch import materialize
from tillwise.sources.csv_files import write_csv_folders
from tillwise.sources.store import read_shop
from tillwise.sources.tables import TableFolder, TableWrite


def win_back_audience(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.AS_OF,
) -> DataFrame:
    """Write the mailing list of lapsing buyers as CSV, partitioned by RFM segment."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    audience = materialize(
        campaigns.win_back_audience(read_shop(spark, store_dir), as_of)
    )
    write_csv_folders(
        output_dir, {"win_back_audience": audience}, partition_by="rfm_segment"
    )
    return cast_decimals_to_double(audience)


def follow_up_schedule(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the 30, 60 and 90 day follow-ups for each signup, with conversion status at each."""
    return campaigns.follow_up_schedule(read_shop(spark, store_dir), settings.LAST_DAY)


def assign_weighted(
    spark: SparkSession, store_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer to a campaign group by weighted random sampling."""
    return campaigns.assign_campaign_groups(
        read_shop(spark, store_dir), settings.CAMPAIGN_SHARES, seed
    )


def flag_subset(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag a random holdout of early signups and write the result partitioned by that flag."""
    catalog = TableFolder(spark, settings.resolve_output_folder(spark, output_dir))
    flags = campaigns.assign_holdout_flags(
        read_shop(spark, store_dir),
        settings.EARLY_SIGNUP_BEFORE,
        settings.HOLDOUT_RATE,
        seed,
    )
    catalog.publish(TableWrite("holdout", flags, partition_by="flagged"))
    return catalog.read("holdout")


def sample_per_row(
    spark: SparkSession, store_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample three distinct products to offer each customer from their tier's pool."""
    shop = read_shop(spark, store_dir)
    return campaigns.sample_offers(
        shop, settings.PREMIUM_TIER, settings.PREMIUM_PRICE, seed=seed
    )


def weighted_sample(
    spark: SparkSession, store_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample order lines to audit, weighted by list value."""
    shop = read_shop(spark, store_dir)
    return cast_decimals_to_double(
        estimates.sample_audit_lines(shop, settings.AUDIT_DRAWS, seed)
    )
