import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import to_tuples
from tests.stores import make_df
from tillwise.functions import dates, money, text
from tillwise.sources.literals import create_literal_df


def round_exact(quotient: Fraction, places: int, half_even: bool) -> Fraction:
    scaled = abs(quotient) * 10**places
    rounded = round(scaled) if half_even else math.floor(scaled + Fraction(1, 2))
    return Fraction(rounded if quotient >= 0 else -rounded, 10**places)


@pytest.mark.parametrize("half_even", [False, True])
@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_ratio_avoids_double_rounding(spark, places, half_even):
    rng = random.Random(places)
    divisors = [Decimal(n) for n in (-8, 3, 16, 200)]
    pairs = [
        (Decimal(rng.randint(-999, 999)), rng.choice(divisors)) for _ in range(300)
    ]
    # Add quotients so close to a rounding tie that any intermediate rounding would make them ties.
    large_divisor = Decimal(10**17)
    for tie in (Decimal("0.5"), Decimal("1.5"), Decimal("-2.5")):
        for epsilon in (Decimal("-0.000001"), 0, Decimal("0.000001")):
            pairs.append((tie.scaleb(-places) * large_divisor + epsilon, large_divisor))
    df = create_literal_df(
        spark, pairs, f"n {money.EXACT_DECIMAL_TYPE}, d {money.EXACT_DECIMAL_TYPE}"
    )
    quotients_df = df.select("*", money.ratio("n", "d", places, half_even=half_even))
    for n, d, actual in quotients_df.collect():
        assert actual == round_exact(Fraction(n) / Fraction(d), places, half_even), (
            n,
            d,
        )


def test_percent_is_null_for_zero_denominator_or_null_input(spark):
    df = create_literal_df(
        spark, [(1, 0), (0, 0), (None, 1), (1, None)], "n bigint, d bigint"
    )
    assert to_tuples(df.select(money.percent("n", "d"))) == [(None,)] * 4


def test_line_revenue_preserves_precision_at_type_limits(spark):
    items_df = make_df(
        spark,
        "order_items",
        [("I1", "O1", "P1", 2**31 - 1, "9999999999.99", "-9.9999")],
    )
    actual = items_df.agg(F.sum(money.line_revenue())).first()[0]
    assert actual == (2**31 - 1) * Fraction("9999999999.99") * Fraction("10.9999")


def test_month_offset_ignores_day_of_month(spark):
    pairs = [
        (date(2024, 1, 31), date(2024, 2, 1)),
        (date(2024, 1, 1), date(2023, 12, 31)),
    ]
    df = create_literal_df(spark, pairs, "a date, b date")
    assert to_tuples(df.select(dates.month_offset("a", "b"))) == [(1,), (-1,)]


def test_shift_date_clamps_to_max_date(spark):
    df = create_literal_df(
        spark, [(date(2025, 1, 1),), (date(2025, 12, 2),), (None,)], "day date"
    )
    shifted_df = df.select(dates.shift_date("day", lit(30), date(2025, 12, 31)))
    assert to_tuples(shifted_df) == [
        (date(2025, 1, 31),),
        (date(2025, 12, 31),),
        (None,),
    ]


def test_timestamp_functions_use_utc_regardless_of_session_time_zone(configured):
    session = configured({"spark.sql.session.timeZone": "America/New_York"})
    timestamps = [
        datetime(2026, 3, 8, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    df = create_literal_df(session, zip(timestamps), "at timestamp").select(
        dates.utc_day("at").alias("day"),
        dates.seconds_between("at", dates.shift_time("at", timedelta(days=1))).alias(
            "later"
        ),
        dates.seconds_between(
            "at", dates.shift_time("at", timedelta(seconds=-0.5))
        ).alias("back"),
    )
    assert to_tuples(df) == [(timestamp.date(), 86400, -1) for timestamp in timestamps]


def test_product_labels(spark):
    cases = {
        ("  éCLAIR box", "Bags"): "Éclair Bag",
        ("a\tB c", "Glass"): "A\tb Glas",
        ("x", "BAGS"): "X BAGS",
        ("x", "Bags\n"): "X Bags\n",
        ("   ", "Bags"): None,
        ("x", None): None,
    }
    df = create_literal_df(spark, cases, "name string, kind string")
    assert to_tuples(df.select(text.product_label("name", "kind"))) == list(
        zip(cases.values())
    )
