"""Default dates, sales filter and campaign parameters for the named queries."""

from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from tillwise.reports.slices import SalesFilter
from tillwise.scratch import new_folder

LAST_DAY = date(2025, 12, 31)
AS_OF = date(2026, 1, 1)
HALF_YEAR_START = date(2025, 7, 1)
HOLIDAY_QUARTER_START = date(2025, 10, 1)

SELECTION = SalesFilter(
    start=date(2024, 10, 15),
    end=date(2025, 9, 30),
    regions=("Coast", "Lakes", "Pilot's Isles"),
    categories=("Gadgets", "Homeware", "Wardrobe"),
)

CAMPAIGN_SHARES = {"A": 0.20, "B": 0.55, "C": 0.25}
EARLY_SIGNUP_BEFORE = date(2024, 6, 29)
HOLDOUT_RATE = 0.30
PREMIUM_TIER = "Gold"
PREMIUM_PRICE = Decimal(100)
AUDIT_DRAWS = 5000
TOP_PRODUCTS = 10


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return output_dir or new_folder(spark, "output")
