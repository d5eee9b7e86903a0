"""Recommend the products each customer is most likely to buy and has not bought yet.

A product's score for a customer is its share of all baskets, plus its weighted associations with
the products that customer usually buys. Each product in a basket contributes one unit of evidence,
split among the other products in it, so a bulk order is weighted by its size rather than by its
number of pairs.

Associations are shrunk towards zero, as in a lasso, so most products are scored by popularity
alone. The best of those are found by scanning the top of the popularity ranking, which gives each
customer's exact top-k list without scoring the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
)

from tillwise.functions.columns import total, zero_if_null
from tillwise.model import Shop
from tillwise.models import quality
from tillwise.models.fitted import FittedModel
from tillwise.operators.frames import union_by_name
from tillwise.operators.joins import salted_join
from tillwise.operators.ranking import top_k_per_group, with_position
from tillwise.reports import sales
from tillwise.reports.baskets import order_products
from tillwise.scratch import ScratchTable, materialize, scope
from tillwise.session import run_concurrently
from tillwise.sources.literals import create_literal_df
from tillwise.sources.tables import TableFolder

LIST_LENGTH = 10
SHRINKAGE = 0.001

# Weight of a customer's own preferences relative to overall popularity.
TASTE_WEIGHT = 4.0

# A customer's candidates get one salt bucket per this many distinct products owned.
KINDS_PER_SALT = 10_000

# Smoothing prior: treat each product as if it had appeared alone in this many extra baskets.
_PRIOR_BASKETS = 10

_PAIR = ["customer_id", "product_id"]


def get_purchases(shop: Shop) -> DataFrame:
    """Return one row per completed order and product, for known customers and products only."""
    orders = sales.completed_orders(shop).join(
        shop.customers.select("customer_id"), "customer_id"
    )
    return order_products(shop, orders).select("order_id", "order_date", *_PAIR)


def fit_recommender(purchases: DataFrame, shrinkage: float = SHRINKAGE) -> FittedModel:
    """Fit ``popularity`` and ``associations`` from the materialized output of ``get_purchases``.

    ``shrinkage`` is subtracted from every association. A product's associations sum to less than 1,
    so fewer than ``1 / shrinkage`` of them stay positive.
    """
    ranking, basket_sizes = run_concurrently(
        purchases.sparkSession,
        lambda: _rank_products(purchases),
        lambda: ScratchTable(
            purchases.groupBy("order_id").count(),
            baskets=count("*"),
            lines=F.sum("count"),
        ),
    )
    num_baskets, num_lines = (
        basket_sizes.metrics[name] or 1 for name in ("baskets", "lines")
    )
    counts = ranking.select("product_id", "count")
    expected_evidence = col("count") / num_lines * col("suggestion_count")
    # Subtract one standard deviation so that one or two chance co-occurrences are ignored.
    excess = col("evidence") - sqrt("variance") - expected_evidence
    strength = excess / (col("count") + _PRIOR_BASKETS) - shrinkage
    associations = (
        _compute_pair_evidence(purchases, basket_sizes.rows, counts, shrinkage)
        .join(counts, "product_id")
        .join(counts.toDF("suggestion", "suggestion_count"), "suggestion")
        .select(
            "product_id",
            "suggestion",
            (col("suggestion_count") / num_baskets).alias("share"),
            strength.alias("strength"),
        )
    )
    popularity = ranking.select(
        "product_id", "position", (col("count") / num_baskets).alias("share")
    )
    tables = {
        "popularity": popularity,
        "associations": associations.filter("strength > 0"),
    }
    return FittedModel(tables=tables)


def _compute_pair_evidence(
    purchases: DataFrame, basket_sizes: DataFrame, counts: DataFrame, shrinkage: float
) -> DataFrame:
    """Sum the ``evidence`` and its ``variance`` over all baskets, per product and ``suggestion``.

    Only pairs whose evidence cannot outweigh the shrinkage are pruned. A basket is low-weight
    (``faint``) if it is so large that it contributes at most ``shrinkage`` to a pair. Such baskets
    cannot create an association on their own, so they are not expanded into pairs; their
    contribution is looked up for the pairs found in other baskets. Either way, an order line is
    paired with at most ``1 / shrinkage`` others.
    """
    pair_keys = ["product_id", "suggestion"]
    weight = col("part")
    evidence_aggs = F.sum(weight).alias("evidence"), F.sum(weight * weight).alias(
        "variance"
    )
    # Use decimals so that sums do not depend on row order.
    pair_weight = (1 / (col("count") - 1)).cast("decimal(13,12)")
    weights = basket_sizes.filter("count > 1").select(
        "order_id", pair_weight.alias("part")
    )
    order_lines = ScratchTable(
        salted_join(
            purchases.select("order_id", "product_id"),
            weights,
            "order_id",
            "product_id",
        ),
        faint=count_if(weight <= shrinkage),
    )
    pairs = (
        order_lines.rows.filter(weight > shrinkage)
        .groupBy("order_id", "part")
        .agg(collect_list("product_id").alias("products"))
        .select("part", "products", explode("products").alias("product_id"))
        .select("part", "product_id", explode("products").alias("suggestion"))
        .filter(col("product_id") < col("suggestion"))
        .groupBy(*pair_keys)
        .agg(*evidence_aggs)
    )
    # Most pairs co-occur only once, which gives a lower bound of zero.
    lower_bound = col("evidence") - sqrt("variance")
    if not order_lines.metrics["faint"]:
        return _symmetrize_pairs(pairs.filter(lower_bound > shrinkage * _PRIOR_BASKETS))

    low_weight_lines = order_lines.rows.filter(weight <= shrinkage)
    # This is an upper bound because low-weight baskets can only increase the variance.
    upper_bound = lower_bound + zero_if_null("faint_evidence")
    low_weight_totals = ScratchTable(
        low_weight_lines.groupBy("product_id").agg(
            F.sum(weight).alias("faint_evidence")
        ),
        most=F.max("faint_evidence"),
    )
    candidates = materialize(
        _symmetrize_pairs(
            pairs.filter(
                lower_bound + low_weight_totals.metrics["most"]
                > shrinkage * _PRIOR_BASKETS
            )
        )
        .join(counts, "product_id")
        .join(low_weight_totals.rows, "product_id", "left")
        .filter(upper_bound > shrinkage * (col("count") + _PRIOR_BASKETS))
        .select(*pairs.columns)
    )
    low_weight_evidence = (
        candidates.join(low_weight_lines, "product_id")
        .join(
            low_weight_lines.withColumnRenamed(*pair_keys),
            ["order_id", "suggestion"],
            "left_semi",
        )
        .groupBy(*pair_keys)
        .agg(*evidence_aggs)
    )
    totals = (F.sum(name).alias(name) for name in ("evidence", "variance"))
    return (
        union_by_name([candidates, low_weight_evidence])
        .groupBy(*pair_keys)
        .agg(*totals)
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair's sums in both directions, once with each product as the ``suggestion``."""
    swapped = struct(
        col("suggestion").alias("product_id"), col("product_id").alias("suggestion")
    )
    both_directions = inline(array(struct("product_id", "suggestion"), swapped))
    return pairs.select(both_directions, "evidence", "variance")


def get_owned_products(purchases: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_purchases`` to one row per customer and product.

    ``part`` is the product's share of the customer's purchases, and ``kinds`` is the customer's
    number of distinct products.
    """
    purchase_counts = materialize(purchases.groupBy(*_PAIR).count())
    customer_totals = materialize(
        purchase_counts.groupBy("customer_id").agg(
            count("*").alias("kinds"), F.sum("count").alias("total")
        )
    )
    share = (col("count") / col("total")).alias("part")
    return materialize(
        purchase_counts.join(customer_totals, "customer_id").select(
            *_PAIR, "kinds", share
        )
    )


def recommend(
    model: FittedModel, owned: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return each customer's top-scoring products, excluding those from ``get_owned_products``.

    A single shuffle co-locates a customer's candidates for both scoring and ranking. For customers
    who own very many products, candidates are salted and each bucket's top results are re-ranked.
    """
    # Sum the score boosts as decimals so that ties do not depend on row order.
    boost = (TASTE_WEIGHT * col("strength") * col("part")).cast("decimal(8,7)")
    associated = owned.join(model.tables["associations"], "product_id").select(
        "customer_id",
        col("suggestion").alias("product_id"),
        "kinds",
        "share",
        boost.alias("pull"),
    )
    candidates = union_by_name(
        [
            associated,
            _get_popular_candidates(owned, model.tables["popularity"], length),
            owned,
        ]
    )
    is_salted = col("kinds") > KINDS_PER_SALT
    unsalted = _explode_ranking_pages(
        candidates.filter(~is_salted).repartition("customer_id")
    )
    salt = pmod(F.hash("product_id"), ceil(col("kinds") / KINDS_PER_SALT))
    salted_keys = ["customer_id", "salt"]
    salted = (
        _explode_ranking_pages(candidates.filter(is_salted))
        .withColumn("salt", salt)
        .repartition(*salted_keys)
    )
    top_per_salt = _top_unowned_products(salted, salted_keys, length)
    top_products = [
        _top_unowned_products(unsalted, ["customer_id"], length),
        top_k_per_group(top_per_salt, ["customer_id"], "score", "product_id", length),
    ]
    return union_by_name(top_products).select(
        "customer_id", "position", "product_id", "score"
    )


def _explode_ranking_pages(candidates: DataFrame) -> DataFrame:
    """Explode each ranking page into one row per product, keeping the other candidate rows."""
    entry_cols = {
        name: coalesce(name, f"entry.{name}") for name in ("product_id", "share")
    }
    exploded = candidates.withColumn("entry", explode_outer("entries"))
    return exploded.withColumns(entry_cols).drop("entries", "entry")


def _top_unowned_products(
    candidates: DataFrame, group_cols: list[str], length: int
) -> DataFrame:
    """Return the top-scoring candidates per group, excluding products already owned."""
    scored = (
        candidates.groupBy(*group_cols, "product_id")
        .agg(
            (F.max("share") + total("pull")).alias("score"),
            count("part").alias("owned"),
        )
        .filter(col("owned") == 0)
    )
    return top_k_per_group(scored, group_cols, "score", "product_id", length)


def _rank_products(rows: DataFrame) -> DataFrame:
    return with_position(
        rows.groupBy("product_id").count(), [desc("count"), "product_id"]
    )


def _get_popular_candidates(
    owned: DataFrame, ranking: DataFrame, length: int
) -> DataFrame:
    """Return enough ranking pages to cover each customer's top ``length`` unowned products.

    The ranking is split into pages of ``length`` products. Every customer gets the first page, and
    needs a further page only if they own a product on the previous one. Each page is a single row
    with an ``entries`` array.
    """
    position = col("position")
    top_ranked_owned = owned.join(ranking, "product_id").filter(
        position < col("kinds") + length
    )
    customer_pages = owned.select("customer_id", "kinds", lit(0).alias("page")).union(
        top_ranked_owned.select("customer_id", "kinds", ceil(position / length))
    )
    entries = collect_list(struct(*ranking.drop("position").columns)).alias("entries")
    pages = ranking.groupBy(floor((position - 1) / length).alias("page")).agg(entries)
    return salted_join(
        materialize(customer_pages.distinct()), pages, "page", "customer_id"
    ).drop("page")


def backtest_recommender(shop: Shop, cutoff: date, output_dir: str) -> DataFrame:
    """Train on purchases before ``cutoff`` and publish the model, recommendations and quality.

    Quality is the number of recommended products bought on or after ``cutoff``, compared with a
    baseline that recommends the unowned products with the most distinct customers.
    """
    catalog = TableFolder(shop.spark, output_dir)
    with scope(shop.spark):
        purchases = materialize(get_purchases(shop))
        train = purchases.filter(col("order_date") < cutoff)
        holdout = purchases.filter(col("order_date") >= cutoff)
        model, owned, holdout_pairs = run_concurrently(
            shop.spark,
            lambda: fit_recommender(train).save(catalog),
            lambda: get_owned_products(train),
            lambda: materialize(holdout.select(*_PAIR).distinct()),
        )
        recommendations, baseline_hits = run_concurrently(
            shop.spark,
            lambda: catalog.save("recommendations", recommend(model, owned)),
            lambda: _count_hits(
                _recommend_by_popularity(owned, holdout_pairs), holdout_pairs
            ),
        )
        hits = [
            ("hits", "model", _count_hits(recommendations, holdout_pairs)),
            ("hits", "popularity", baseline_hits),
        ]
        catalog.save(
            "quality",
            create_literal_df(shop.spark, hits, quality.REPORT_SCHEMA).coalesce(1),
        )
    return recommendations


def _recommend_by_popularity(owned: DataFrame, holdout_pairs: DataFrame) -> DataFrame:
    """Return baseline recommendations for holdout customers only, as no others can score a hit."""
    holdout_customers = materialize(holdout_pairs.select("customer_id").distinct())
    returning = owned.join(holdout_customers, "customer_id", "left_semi")
    pages = _get_popular_candidates(returning, _rank_products(owned), LIST_LENGTH)
    unowned = pages.select("customer_id", inline("entries")).join(
        owned, _PAIR, "left_anti"
    )
    return top_k_per_group(unowned, ["customer_id"], "count", "product_id", LIST_LENGTH)


def _count_hits(recommendations: DataFrame, holdout_pairs: DataFrame) -> int:
    return recommendations.join(holdout_pairs, _PAIR, "left_semi").count()
