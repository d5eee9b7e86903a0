"""Customer segmentation by recency, frequency and monetary value (RFM).

Buyers are bucketed into equal-sized quartiles on each measure, scored 1 (worst) to 4 (best). Ties
are broken by customer ID, so equal values may span quartiles. The scores determine the segment.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, expr, lit

from tillwise.functions.columns import first_match, zero_if_null
from tillwise.functions.dates import days_since
from tillwise.functions.money import round_to_cents, percent, ratio
from tillwise.model import Shop
from tillwise.operators.ranking import global_ntile
from tillwise.operators.series import share_of_total
from tillwise.reports import sales
from tillwise.scratch import materialize
from tillwise.session import map_concurrently

# The segments in order of precedence, with the scores that each requires.
SEGMENT_RULES = {
    "Champions": "r_score = 4 AND f_score >= 3 AND m_score >= 3",
    "Loyal": "r_score >= 3 AND f_score >= 3",
    "Recent": "r_score = 4",
    "Potential Loyalist": "r_score >= 2 AND m_score >= 3",
    "At Risk": "r_score <= 2 AND f_score >= 3",
    "Lost": "r_score = 1 AND f_score >= 2",
}
FALLBACK_SEGMENT = "Needs Attention"

LAPSING_SEGMENTS = ("At Risk", "Lost")
DISENGAGED_SEGMENTS = (*LAPSING_SEGMENTS, FALLBACK_SEGMENT)

QUARTILES = 4

# Score column -> (measure column, sign). The sign is 1 if higher is better, -1 if lower is better.
SCORES = {
    "r_score": ("recency_days", -1),
    "f_score": ("frequency", 1),
    "m_score": ("monetary", 1),
}


def rfm_label() -> Column:
    """Return the first segment whose rule matches the row's RFM scores."""
    rules = ((expr(rule), segment) for segment, rule in SEGMENT_RULES.items())
    return first_match(rules, default=FALLBACK_SEGMENT)


def day_after_last_order(shop: Shop) -> date:
    """Return the default as-of date: the day after the last order, or today if none is dated."""
    last_order_date = shop.orders.agg(F.max("order_date")).first()[0]
    return last_order_date + date.resolution if last_order_date else date.today()


def aggregate_rfm_measures(
    orders: DataFrame, as_of: date | Column, *group_cols: str
) -> DataFrame:
    """Compute RFM measures per customer from one row per order with unrounded ``revenue``."""
    return orders.groupBy("customer_id", *group_cols).agg(
        days_since(F.max("order_date"), as_of).alias("recency_days"),
        count("*").alias("frequency"),
        round_to_cents(F.sum("revenue")).alias("monetary"),
    )


def rfm_measures(
    shop: Shop, as_of: date | None = None, customer_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``customer_cols`` followed by RFM measures for known customers with a sold line."""
    measures = aggregate_rfm_measures(
        sales.sold_orders(shop), as_of or day_after_last_order(shop)
    )
    return shop.customers.select("customer_id", *customer_cols).join(
        measures, "customer_id"
    )


def score_buyers(measures: DataFrame) -> DataFrame:
    """Add quartile scores computed over the input buyers, ``rfm_total`` and ``rfm_segment``."""
    return _score_materialized(materialize(measures))


def _score_materialized(measures: DataFrame) -> DataFrame:
    compute_quartile = partial(
        global_ntile, measures, key="customer_id", tiles=QUARTILES
    )
    sort_keys = (col(measure) * sign for measure, sign in SCORES.values())
    scores = map_concurrently(measures.sparkSession, compute_quartile, sort_keys)
    r, f, m = map(col, SCORES)
    return measures.withColumns(dict(zip(SCORES, scores))).withColumns(
        {"rfm_total": r + f + m, "rfm_segment": rfm_label()}
    )


def rfm_segments(shop: Shop, as_of: date | None = None) -> DataFrame:
    """Return the RFM measures, scores and segment of every known buyer."""
    return score_buyers(rfm_measures(shop, as_of, ("name", "region", "segment")))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Return each segment's size and mean measures, largest first. Means round half to even."""
    mean_cols = {
        "avg_recency": "recency_days",
        "avg_frequency": "frequency",
        "avg_monetary": "monetary",
    }
    summary = segments.groupBy("rfm_segment").agg(
        count("*").alias("customers"),
        *(
            ratio(F.sum(measure), count(measure), 1, half_even=True).alias(name)
            for name, measure in mean_cols.items()
        ),
    )
    return summary.orderBy(desc("customers"), "rfm_segment")


def rfm_score_grid(segments: DataFrame) -> DataFrame:
    """Return the buyer count, total spend and segment for each observed score combination."""
    return segments.groupBy(*SCORES, "rfm_total", "rfm_segment").agg(
        count("*").alias("customers"), F.sum("monetary").alias("monetary")
    )


def rfm_segment_migration(shop: Shop, from_date: date, to_date: date) -> DataFrame:
    """Count segment transitions between two dates. First-time buyers transition from ``New``.

    Each scoring uses only orders before its date. Both sets of measures are computed in one pass.
    """
    if from_date >= to_date:
        raise ValueError("The first scoring must come before the second")
    scoring_day = col("scoring_day")
    eligible_orders = (
        sales.sold_orders(shop.before(to_date))
        .withColumn("scoring_day", explode(lit([from_date, to_date])))
        .filter(col("order_date") < scoring_day)
    )
    measures = materialize(
        aggregate_rfm_measures(eligible_orders, scoring_day, "scoring_day").join(
            shop.customers.select("customer_id"), "customer_id"
        )
    )

    def get_segments(as_of: date) -> DataFrame:
        scored = _score_materialized(measures.filter(scoring_day == as_of))
        return scored.select("customer_id", "rfm_segment")

    from_segments, to_segments = map_concurrently(
        measures.sparkSession, get_segments, (from_date, to_date)
    )
    transitions = (
        to_segments.withColumnRenamed("rfm_segment", "to_segment")
        .join(from_segments, "customer_id", "left")
        .groupBy(
            coalesce("rfm_segment", lit("New")).alias("from_segment"), "to_segment"
        )
        .agg(count("*").alias("customers"))
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("share_pct", percent("customers", from_segment_total))


def customer_spend_deciles(shop: Shop) -> DataFrame:
    """Bucket known buyers into spend deciles and aggregate revenue for each decile."""
    buyers = materialize(
        sales.buyer_sales(shop)
        .join(shop.customers, "customer_id")
        .select("customer_id", round_to_cents(zero_if_null("revenue")).alias("spend"))
    )
    return (
        buyers.withColumn("decile", global_ntile(buyers, "spend", "customer_id", 10))
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
            F.sum("spend").alias("revenue"),
        )
        .withColumn("revenue_share_pct", share_of_total("revenue"))
        .orderBy("decile")
    )
