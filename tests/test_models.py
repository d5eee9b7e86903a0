"""Models outperform their baselines on held-out orders, avoid data leakage, and can be reloaded."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import assert_rows_equal, to_tuples, run_duckdb
from tests.stores import make_df, make_shop
from tillwise import read_shop
from tillwise.models import buyers, clusters, demand, pricing, recommendations, returns
from tillwise.models import quality as metrics
from tillwise.models.fitted import FittedModel
from tillwise.queries import load_duckdb_sql, predictions
from tillwise.reports import rfm
from tillwise.sources.literals import create_literal_df
from tillwise.sources.tables import TableFolder

CUTOFF = date(2025, 10, 1)
RETURNS_CUTOFF = date(2025, 7, 1)
STORES = ("sample_store", "awkward_store", "empty_store")

SOLD_SQL = f"({load_duckdb_sql('sold')})"
KNOWN_BUYERS_SQL = f"""
    FROM {SOLD_SQL} SEMI JOIN shop_customers USING (customer_id)
    GROUP BY customer_id HAVING min(order_date) < '{CUTOFF}'
"""
IN_QUARTER_SQL = f"order_date BETWEEN '{CUTOFF}' AND '2025-12-31'"

# Reference SQL for each query's model-independent columns.
GROUND_TRUTH_SQL = {
    "churn_risk_scores": f"""
        SELECT customer_id, count(*) FILTER ({IN_QUARTER_SQL}) = 0 AS churned {KNOWN_BUYERS_SQL}
    """,
    "customer_value_forecast": f"""
        SELECT customer_id,
               round(coalesce(sum(value) FILTER (order_date < '{CUTOFF}'), 0), 2) AS past_revenue,
               round(coalesce(sum(value) FILTER ({IN_QUARTER_SQL}), 0), 2) AS actual_revenue
        {KNOWN_BUYERS_SQL}
    """,
    "return_risk_scores": f"""
        SELECT order_id, status = 'Returned' AS returned FROM shop_orders
        WHERE status IN ('Delivered', 'Returned') AND order_date >= '{RETURNS_CUTOFF}'
    """,
    "daily_revenue_forecast": f"""
        WITH sales AS (
          SELECT *, order_date AS day FROM {SOLD_SQL} JOIN shop_products USING (product_id)
        )
        SELECT day, category, round(coalesce(sum(value), 0), 2) AS actual_revenue
        FROM (
          SELECT category, DATE '{CUTOFF}' + unnest(range(92))::INTEGER AS day
          FROM (SELECT DISTINCT category FROM sales WHERE day < '{CUTOFF}' AND category IS NOT NULL)
        ) LEFT JOIN sales USING (day, category) GROUP BY ALL
    """,
    "rfm_clusters": f"""
        SELECT customer_id, recency_days, frequency, monetary FROM ({load_duckdb_sql("rfm_segments")})
        WHERE recency_days IS NOT NULL AND monetary IS NOT NULL
    """,
    "product_recommendations": f"""
        WITH history AS (
          FROM {SOLD_SQL} SEMI JOIN shop_customers USING (customer_id)
          SEMI JOIN shop_products USING (product_id) WHERE order_date < '{CUTOFF}'
        )
        SELECT customer_id, unnest(generate_series(1, least(10, others))) AS position
        FROM (
          SELECT customer_id,
            (SELECT count(DISTINCT product_id) FROM history) - count(DISTINCT product_id) AS others
          FROM history GROUP BY customer_id
        )
    """,
}


@pytest.fixture(scope="module")
def backtest(request, spark, background, stores, tmp_path_factory):
    """Submit all backtests up front and return a getter for a query's rows and output catalog."""

    def run_query(query: str, store_dir: str, output_dir: str):
        result = getattr(predictions, query)(spark, store_dir, output_dir).toArrow()
        return result, TableFolder(spark, output_dir)

    futures = {
        (query, path): background.submit(
            run_query, query, path, str(tmp_path_factory.mktemp(query))
        )
        for query in GROUND_TRUTH_SQL
        for path in stores.values()
    }

    def get_result(query: str, store: str = "sample_store"):
        return futures[query, request.getfixturevalue(store)].result()

    return get_result


def read_quality_metrics(catalog: TableFolder) -> dict[tuple[str, str], float]:
    return {row[:2]: row[2] for row in to_tuples(catalog.read("quality"))}


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("store", STORES)
@pytest.mark.parametrize("query", GROUND_TRUTH_SQL)
def test_output_matches_ground_truth_and_has_valid_scores(
    request, backtest, query, store
):
    result, _ = backtest(query, store)
    expected = run_duckdb(GROUND_TRUTH_SQL[query], request.getfixturevalue(store))
    assert_rows_equal(result.select(expected.column_names), to_tuples(expected))
    scores = (
        result.drop_columns(expected.column_names).to_pandas().select_dtypes("number")
    )
    assert np.isfinite(scores.to_numpy()).all() and (scores.to_numpy() >= 0).all()
    assert (scores.filter(like="probability").to_numpy() <= 1).all()


def test_churn_model_beats_recency_and_constant_baselines(backtest):
    result, catalog = backtest("churn_risk_scores")
    scores = result.to_pandas()
    quality = read_quality_metrics(catalog)
    auc = area_under_roc(scores.churn_probability, scores.churned)
    assert auc == pytest.approx(quality["area_under_roc", "model"], abs=1e-9)
    assert auc > quality["area_under_roc", "recency"] > 0.7
    assert (
        (scores.churn_probability - scores.churned) ** 2
    ).mean() < scores.churned.var(ddof=0)


def test_value_forecast_beats_past_revenue_and_mean_baselines(backtest):
    result, catalog = backtest("customer_value_forecast")
    scores = result.to_pandas().drop(columns="customer_id")
    rank_corr = scores.rank().corr().actual_revenue
    actual = scores.actual_revenue
    assert rank_corr.predicted_revenue > rank_corr.past_revenue
    reported_corr = read_quality_metrics(catalog)["rank_correlation", "model"]
    assert reported_corr == pytest.approx(rank_corr.predicted_revenue, abs=1e-9)
    assert (scores.predicted_revenue - actual).abs().mean() < (
        actual - actual.mean()
    ).abs().mean()


def test_return_risk_meets_auc_threshold_and_is_calibrated(backtest):
    scores = backtest("return_risk_scores")[0].to_pandas()
    assert area_under_roc(scores.return_probability, scores.returned) >= 0.68
    assert scores.return_probability.mean() == pytest.approx(
        scores.returned.mean(), abs=0.015
    )


def test_daily_forecast_beats_flat_baseline(backtest):
    result, catalog = backtest("daily_revenue_forecast")
    forecast = result.to_pandas()
    quality = read_quality_metrics(catalog)
    mae = (forecast.forecast_revenue - forecast.actual_revenue).abs().mean()
    assert mae == pytest.approx(quality["mean_absolute_error", "model"])
    assert mae < 0.8 * quality["mean_absolute_error", "flat"]


def test_clusters_are_compact_and_ordered_by_spend(backtest):
    pdf = backtest("rfm_clusters")[0].to_pandas()
    features = np.c_[
        pdf.recency_days, np.log1p(pdf.frequency), np.log1p(pdf.monetary.clip(0))
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[pdf.cluster == n].mean(axis=0) for n in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.99
    assert distances.min(axis=1).sum() <= 0.4 * (features**2).sum()
    assert pdf.groupby("cluster").monetary.mean().is_monotonic_increasing


def test_recommendations_are_sorted_exclude_owned_and_beat_popularity(
    backtest, sample_store
):
    result, catalog = backtest("product_recommendations")
    purchases_sql = f"""
        SELECT DISTINCT order_date < '{CUTOFF}', customer_id, product_id FROM {SOLD_SQL}
        SEMI JOIN shop_customers USING (customer_id) SEMI JOIN shop_products USING (product_id)
        WHERE order_date IS NOT NULL
    """
    owned = defaultdict(set)
    held_out = defaultdict(set)
    for is_history, customer, product in to_tuples(
        run_duckdb(purchases_sql, sample_store)
    ):
        (owned if is_history else held_out)[customer].add(product)
    popularity = Counter(product for products in owned.values() for product in products)
    ranking = sorted(popularity, key=lambda product: (-popularity[product], product))
    hits = Counter()
    for customer, recs in (
        result.to_pandas().sort_values("position").groupby("customer_id")
    ):
        assert recs.score.is_monotonic_decreasing and recs.product_id.is_unique
        assert owned[customer].isdisjoint(recs.product_id)
        popular = [product for product in ranking if product not in owned[customer]][
            :10
        ]
        hits["hits", "model"] += len(held_out[customer].intersection(recs.product_id))
        hits["hits", "popularity"] += len(held_out[customer].intersection(popular))
    assert read_quality_metrics(catalog) == hits
    assert hits["hits", "model"] > 1.2 * hits["hits", "popularity"]


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "KINDS_PER_SALT", 7)
    rng = random.Random(5)
    shares = {f"P{n:02d}": (40 - n) // 2 / 64 for n in range(40)}
    strengths = {
        tuple(rng.sample([*shares], 2)): rng.randint(1, 8) / 16 for _ in range(60)
    }
    owned = {f"C{n}": rng.sample([*shares], n) for n in (1, 3, 20, 38, 40)}
    owned["best sellers only"] = [*shares][:17]
    popularity = [(key, n, share) for n, (key, share) in enumerate(shares.items(), 1)]
    associations = [
        (a, b, shares[b], strength) for (a, b), strength in strengths.items()
    ]
    owned_rows = [
        (buyer, key, len(keys), 0.25) for buyer, keys in owned.items() for key in keys
    ]
    tables = {
        name: create_literal_df(spark, rows, f"product_id string, {columns}")
        for name, rows, columns in [
            ("popularity", popularity, "position bigint, share double"),
            (
                "associations",
                associations,
                "suggestion string, share double, strength double",
            ),
        ]
    }
    owned_df = create_literal_df(
        spark,
        owned_rows,
        "customer_id string, product_id string, kinds bigint, part double",
    )
    expected = []
    weight = 0.25 * recommendations.TASTE_WEIGHT
    for buyer, keys in owned.items():
        scores = {
            candidate: share
            + weight * sum(strengths.get((key, candidate), 0) for key in keys)
            for candidate, share in shares.items()
            if candidate not in keys
        }
        top_k = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:4]
        expected += [(buyer, position, *pair) for position, pair in enumerate(top_k, 1)]
    assert_rows_equal(
        recommendations.recommend(FittedModel(tables=tables), owned_df, length=4),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "job", "cutoff", "columns"),
    [
        ("churn_risk_scores", buyers.backtest_churn, CUTOFF, 2),
        ("customer_value_forecast", buyers.backtest_value, CUTOFF, 3),
        ("daily_revenue_forecast", demand.backtest_daily_revenue, CUTOFF, 3),
        ("product_recommendations", recommendations.backtest_recommender, CUTOFF, 4),
        ("return_risk_scores", returns.backtest_return_risk, RETURNS_CUTOFF, 2),
    ],
    ids=["churn", "value", "demand", "recommendations", "returns"],
)
def test_held_out_statuses_do_not_leak_into_predictions(
    spark, backtest, awkward_store, tmp_path, query, job, cutoff, columns
):
    shop = read_shop(spark, awkward_store)
    status = col("status")
    swapped = when(status == "Delivered", "Returned").when(
        status == "Returned", "Delivered"
    )
    modified_status = when(col("order_date") >= cutoff, swapped).otherwise(status)
    modified_shop = replace(
        shop, orders=shop.orders.withColumn("status", modified_status)
    )
    actual = job(modified_shop, cutoff, str(tmp_path))

    def extract_predictions(result) -> dict:
        return {row[: columns - 1]: row[columns - 1] for row in to_tuples(result)}

    expected, _ = backtest(query, "awkward_store")
    assert extract_predictions(actual) == pytest.approx(extract_predictions(expected))


def test_reloaded_models_reproduce_predictions(spark, backtest, awkward_store):
    shop = read_shop(spark, awkward_store)
    snapshot = buyers.build_snapshots(shop, [CUTOFF])
    settled = shop.between(RETURNS_CUTOFF).orders.where(
        "status IN ('Delivered', 'Returned')"
    )
    owned = recommendations.get_owned_products(
        recommendations.get_purchases(shop.before(CUTOFF))
    )
    measures = rfm.rfm_measures(shop, date(2026, 1, 1)).dropna()
    scorers = {
        "churn_risk_scores": lambda model: buyers.score_churn(model, snapshot, CUTOFF),
        "customer_value_forecast": lambda model: buyers.score_value(
            model, snapshot, CUTOFF
        ),
        "return_risk_scores": lambda model: returns.score_return_risk(
            model, settled, shop
        ),
        "daily_revenue_forecast": lambda model: demand.forecast_daily_revenue(
            model, CUTOFF
        ),
        "rfm_clusters": lambda model: clusters.assign_clusters(model, measures),
        "product_recommendations": lambda model: recommendations.recommend(
            model, owned
        ),
    }
    for query, score in scorers.items():
        expected, catalog = backtest(query, "awkward_store")
        actual = score(FittedModel.load(catalog))
        common_cols = [name for name in expected.column_names if name in actual.columns]
        assert_rows_equal(
            actual.select(*common_cols), to_tuples(expected.select(common_cols))
        )


def test_recommends_discount_only_with_sufficient_sales_uplift(spark):
    # Units per line item at 0% and 20% discount.
    demand_curves = {"responsive": (10, 60), "indifferent": (30, 30)}
    demand_curves |= {"rare1": (1, 1), "rare2": (1, 1)}
    products = [
        (key, key, "All", "", 100, 10 if "rare" in key else 40) for key in demand_curves
    ]
    items = [
        (f"{key}{n}", "O1", key, units[n % 2], 100, 0.2 * (n % 2))
        for key, units in demand_curves.items()
        for n in range(2000)
    ]
    order = ("O1", "C1", "2025-01-01", "Shipped", 0)
    shop = make_shop(spark, products=products, orders=[order], order_items=items)
    rows = pricing.recommend_prices(shop, price_changes=[0]).collect()
    actual = {
        row.product_id: (row.recommended_price, row.recommended_discount)
        for row in rows
    }
    assert actual == {"responsive": (100, 0.2), "indifferent": (100, 0)}
    assert all(row.expected_gain > 0 for row in rows)


def test_recommends_price_increase_only_for_inelastic_demand(spark):
    # Line item counts in January and February, before and after a price increase from 80 to 100.
    line_counts = {"sensitive": (3000, 1000), "loyal": (2000, 2000)}
    products, items = [("filler", "", None, "", 1, 0)], []
    orders = [
        (f"O{month}", "C1", f"2025-0{month}-01", "Shipped", 0) for month in (1, 2)
    ]
    for key, (january, february) in line_counts.items():
        products += [(key, "", key, "", 100, 50), (f"rare {key}", "", key, "", 100, 1)]
        items += [("O1", key, 1, 80, 0)] * january + [("O2", key, 1, 100, 0)] * february
        items += [("O1", f"rare {key}", 1, 100, 0)]
    items += [("O2", "filler", 1, 1, 0)] * 2000
    items_with_ids = [(f"I{n}", *item) for n, item in enumerate(items)]
    shop = make_shop(
        spark, products=products, orders=orders, order_items=items_with_ids
    )
    actual = pricing.recommend_prices(shop, None, [-0.05, 0, 0.05, 0.1]).orderBy(
        "product_id"
    )
    assert to_tuples(
        actual.select("product_id", "price_elasticity", "recommended_price")
    ) == [
        ("loyal", pytest.approx(0, abs=0.05), 110),
        ("sensitive", pytest.approx(np.log(1 / 3) / np.log(1.25), rel=0.1), 95),
    ]


@pytest.mark.parametrize("store", STORES)
def test_recommends_prices_for_all_high_volume_low_margin_products(
    request, spark, store
):
    store_dir = request.getfixturevalue(store)
    actual = predictions.price_recommendations(spark, store_dir).toArrow()
    expected = run_duckdb(load_duckdb_sql("high_volume_low_margin_products"), store_dir)
    assert_rows_equal(
        actual.select(["product_id"]), to_tuples(expected.select(["product_id"]))
    )
    assert np.isfinite(actual.to_pandas().select_dtypes("number").to_numpy()).all()


def shop_with_products_due(spark, keys, lines=()):
    """Build a shop with one high-volume (price 100, cost 60) and one low-volume product per key."""
    products = [(key, "", "All", "", 100, 60) for key in keys]
    products += [(f"rare {key}", "", "All", "", 100, 1) for key in keys]
    orders = [
        (f"O{month}", "C1", f"2025-0{month}-01", "Shipped", 0) for month in range(1, 10)
    ]
    lines = [
        *lines,
        *(("O1", key, 9 if key in keys else 1, 100, 0) for key, *_ in products),
    ]
    items = [(f"I{n}", *line) for n, line in enumerate(lines)]
    return make_shop(spark, products=products, orders=orders, order_items=items)


def test_price_trials_recover_optimal_price_per_product(spark):
    # With constant elasticity e, the optimal price is cost * e / (e + 1).
    elasticities = {"95": -19 / 7, "120": -2, "140": -1.75, "300": -1.25, "70": -7}
    rng, trials = np.random.default_rng(1), []
    for key, elasticity in elasticities.items():
        for price in rng.uniform(85, 155, 60).round(2):
            units = int(rng.poisson(50_000 * (price / 100) ** elasticity))
            trials.append((len(trials), key, "2025-01-01", price, 0, 10**6, units))
    trials += [
        (-1, "120", None, 0, 0, 9, 9),
        (-2, "120", None, 999, 1, 9, 9),
        (-3, *[None] * 6),
    ]
    shop = shop_with_products_due(spark, elasticities)
    rows = pricing.recommend_prices(
        shop, make_df(spark, "price_trials", trials)
    ).collect()
    assert {
        row.product_id: (row.recommended_price, row.limited_by) for row in rows
    } == {
        **{
            key: (pytest.approx(int(key), rel=0.02), None)
            for key in ("95", "120", "140")
        },
        "300": (pytest.approx(155, rel=0.03), "highest"),
        "70": (pytest.approx(85, rel=0.03), "lowest"),
    }


def test_elasticity_accounts_for_zero_sales_months(spark):
    # Sales are unchanged in the first month after the price increase, then zero for seven months.
    lines = [("O1", "P", 9, 100, 0)] * 19 + [("O2", "P", 9, 120, 0)] * 20
    lines += [(f"O{month}", "others", 1, 1, 0) for month in range(1, 10)] * 300
    (row,) = pricing.recommend_prices(
        shop_with_products_due(spark, ["P"], lines)
    ).collect()
    assert row.price_elasticity < -6
    assert (row.recommended_price, row.limited_by) == (100, "lowest")


def test_rank_metrics_are_exact_with_tiny_scores_class_imbalance_and_ties(scattered):
    rng = np.random.default_rng(2)
    actual = (rng.random(3000) < 0.01).astype(float)
    perfect = 1e-4 + 3e-4 * actual
    noisy = (actual + rng.normal(size=3000)).round(1) * 1e-6
    scores = pd.DataFrame(
        {"actual": actual, "perfect": perfect, "noisy": noisy, "flat": 1.0}
    )
    df = create_literal_df(
        scattered, scores.values, " double, ".join(scores) + " double"
    )
    predictors = {name: name for name in ("perfect", "noisy", "flat")}
    aucs = {
        "perfect": 1,
        "noisy": area_under_roc(scores.noisy, scores.actual > 0),
        "flat": 0.5,
    }
    assert_rows_equal(
        metrics.area_under_roc(df, "actual", predictors).drop("metric"), aucs.items()
    )
    correlations = {
        "perfect": 1,
        "noisy": scores.rank().corr().actual.noisy,
        "flat": None,
    }
    assert_rows_equal(
        metrics.rank_correlation(df, "actual", predictors).drop("metric"),
        correlations.items(),
    )


def test_large_identical_baskets_do_not_cause_pair_explosion(spark):
    lines = spark.range(8 * 20_000).selectExpr("id % 8", "id % 8", "id div 8")
    columns = ("order_id", "customer_id", "product_id")
    history = lines.union(spark.range(8, 9).select("id", "id", "id")).toDF(*columns)
    model = recommendations.fit_recommender(history)
    assert model.tables["associations"].count() < 20_000
    recs = recommendations.recommend(model, recommendations.get_owned_products(history))
    assert_rows_equal(
        recs.select("customer_id", "position"), [(8, n + 1) for n in range(10)]
    )


@pytest.mark.parametrize("shrinkage", [recommendations.SHRINKAGE, 0.025, 0])
def test_associations_match_brute_force_pair_enumeration(spark, shrinkage):
    rng = random.Random(6)
    baskets = [[0, 1, *range(100 + 46 * n, 146 + 46 * n)] for n in range(3)]
    baskets += [
        rng.sample(range(2, 90), size) for size in (2, 3, 5, 17, 33, 40, 41, 42, 80) * 2
    ]
    baskets += [[2, 3], [4, 5, 6]] * 4 + [[2, 3, *range(300, 1400)]]
    baskets += [[n] for n in range(2000, 2500)]
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    counts = Counter(product for _, product in lines)
    evidence = Counter()
    variance = Counter()
    for basket in baskets:
        for pair in permutations(basket, 2):
            evidence[pair] += 1 / (len(basket) - 1)
            variance[pair] += 1 / (len(basket) - 1) ** 2
    expected = {}
    for (a, b), cooccurrence in evidence.items():
        excess = (
            cooccurrence - variance[a, b] ** 0.5 - counts[a] * counts[b] / len(lines)
        )
        if (strength := excess / (counts[a] + 10) - shrinkage) > 0:
            expected[a, b] = strength
    assert (2, 3) in expected and ((0, 1) in expected) == (shrinkage < 0.025)

    history = create_literal_df(spark, lines, "order_id long, product_id long")
    rows = (
        recommendations.fit_recommender(history, shrinkage)
        .tables["associations"]
        .collect()
    )
    strengths = {(row.product_id, row.suggestion): row.strength for row in rows}
    assert strengths == pytest.approx(expected, abs=1e-9)
