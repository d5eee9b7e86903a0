"""Check that samples follow the expected distributions regardless of row order or partitioning."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql.functions import col, when

from tests.comparing import assert_rows_equal, to_tuples
from tests.stores import make_shop
from tillwise import Shop, read_shop
from tillwise.operators import sampling
from tillwise.queries import campaigns as named
from tillwise.reports import campaigns, estimates
from tillwise.sources.literals import create_literal_df
from tillwise.sources.tables import TableFolder


def assert_binomial(count: int, trials: int, prob: float) -> None:
    assert abs(count - trials * prob) <= 4 * math.sqrt(trials * prob * (1 - prob)) + 1


def test_choices_and_flags_are_independent_and_match_expected_rates(spark):
    weights = {"A": 4, "never": 0, "B": 11, "C": 5}
    draws = spark.range(20_000).select(
        sampling.weighted_choice("id", weights, 42).alias("choice"),
        sampling.random_flag("id", 0.3, 42).alias("flag"),
    )
    counts = Counter(to_tuples(draws))
    assert {choice for choice, _ in counts} == {"A", "B", "C"}
    for (choice, flag), count in counts.items():
        assert_binomial(count, 20_000, weights[choice] / 20 * (0.3 if flag else 0.7))


def test_rejects_invalid_weights_and_rates(spark):
    with pytest.raises(ValueError):
        sampling.weighted_choice("id", {"A": 0}, 1)
    with pytest.raises(ValueError):
        sampling.random_flag("id", 1.5, 1)


@pytest.mark.parametrize("max_bucket_rows", [sampling.MAX_BUCKET_ROWS, 5])
def test_weighted_sample_is_proportional_to_weights(
    scattered, monkeypatch, max_bucket_rows
):
    monkeypatch.setattr(sampling, "MAX_BUCKET_ROWS", max_bucket_rows)
    key = col("id")
    weight = when(key == 0, 50_000).when(key % 5 != 4, key % 5 - 1)
    sample = to_tuples(
        sampling.weighted_sample(scattered.range(100_000), "id", weight, 4000, 7)
    )
    assert sorted(draw_id for draw_id, _, _ in sample) == list(range(1, 4001))
    counts_by_weight = Counter(weight for _, _, weight in sample)
    assert set(counts_by_weight) == {1, 2, 50_000}
    for weight, group_weight in {1: 20_000, 2: 40_000, 50_000: 50_000}.items():
        assert_binomial(counts_by_weight[weight], 4000, group_weight / 110_000)
    assert_binomial(sum(key >= 50_000 for _, key, _ in sample), 4000, 30_000 / 110_000)


def test_sample_is_empty_without_positive_weights(spark):
    items = [(f"I{units}", "O1", "P1", units, 5, 0) for units in (0, -1, None)]
    assert estimates.sample_audit_lines(
        make_shop(spark, order_items=items), 10
    ).isEmpty()


def test_sample_per_row_is_uniform_without_replacement(scattered):
    pools = [(0, name) for name in "abcd"] + [(1, "x"), (1, "y"), (None, "z")]
    members = create_literal_df(scattered, pools, "pool bigint, member string")
    df = scattered.range(18_000).withColumn("pool", col("id") % 3)
    samples_by_key = defaultdict(tuple)
    sample = sampling.sample_per_row(df, "id", members, "member", 3, 1)
    for key, _, member in sorted(to_tuples(sample)):
        samples_by_key[key] += (member,)
    assert len(samples_by_key) == 12_000
    counts = Counter(samples_by_key.values())
    assert set(counts) == {*permutations("abcd", 3), *permutations("xy")}
    for sequence, count in counts.items():
        assert_binomial(count, 6000, 1 / 24 if len(sequence) == 3 else 1 / 2)


def test_offers_are_sampled_from_customer_tier_pool(spark, awkward_store):
    shop = read_shop(spark, awkward_store)
    offers = named.sample_per_row(spark, awkward_store)
    joined = offers.join(shop.customers, "customer_id").join(
        shop.products, "product_id"
    )
    rows = to_tuples(joined.select("slot", "segment", "price"))
    assert Counter(slot for slot, _, _ in rows) == dict.fromkeys(
        (1, 2, 3), shop.customers.count()
    )
    assert all((tier == "Gold") == (price >= 100) for _, tier, price in rows)


def test_holdout_splits_customers_into_two_partitions(spark, sample_store, tmp_path):
    flags = to_tuples(named.flag_subset(spark, sample_store, str(tmp_path)))
    counts = Counter(row[1:] for row in flags)
    assert set(counts) == {(False, False), (True, False), (True, True)}
    assert_binomial(counts[True, True], counts[True, True] + counts[True, False], 0.3)
    catalog = TableFolder(spark, str(tmp_path))
    holdout, rest = (
        set(to_tuples(catalog.read("holdout", [flag]))) for flag in (True, False)
    )
    assert holdout == {row for row in flags if row[2]}
    assert len(holdout | rest) == read_shop(spark, sample_store).customers.count()


@pytest.mark.parametrize(
    "draw",
    [
        lambda shop, seed: campaigns.assign_campaign_groups(
            shop, {"A": 1, "B": 2}, seed
        ),
        lambda shop, seed: campaigns.assign_holdout_flags(
            shop, date(2025, 1, 1), 0.5, seed
        ),
        lambda shop, seed: campaigns.sample_offers(
            shop, "Gold", Decimal(100), seed=seed
        ),
        lambda shop, seed: estimates.sample_audit_lines(shop, 200, seed),
        lambda shop, seed: estimates.sampled_revenue_estimate(shop, seed=seed),
    ],
    ids=["groups", "holdout", "offers", "audit", "estimate"],
)
def test_sampling_depends_on_seed_not_partitioning(
    spark, scattered, awkward_store, draw
):
    shop = read_shop(spark, awkward_store)
    other_shop = read_shop(scattered, awkward_store)
    repartitioned = Shop(*(df.repartition(4) for df in other_shop.tables().values()))
    expected = to_tuples(draw(shop, 42))
    assert_rows_equal(draw(repartitioned, 42), expected)
    assert set(to_tuples(draw(shop, 43))) != set(expected)
