"""Check that fitting demand curves does not shuffle the stored observations."""

import re

from tests.stores import make_df, make_shop
from tillwise.models import pricing
from tillwise.scratch import ScratchTable


def test_product_fit_iterations_do_not_shuffle_observations(scattered, monkeypatch):
    plans = []

    def capture_plan(df, **metrics):
        if "longest" in metrics and "product_id" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return ScratchTable(df, **metrics)

    monkeypatch.setattr(pricing, "ScratchTable", capture_plan)
    shop = make_shop(
        scattered,
        products=[("P", "", "All", "", 100, 60), ("rare", "", "All", "", 100, 1)],
        orders=[("O1", "C1", "2025-01-01", "Shipped", 0)],
        order_items=[("I1", "O1", "P", 9, 100, 0), ("I2", "O1", "rare", 1, 100, 0)],
    )
    # Price elasticity is -2, and the last trial is a duplicate.
    offers = [(100, 900), (150, 300), (150, 500), (150, 500)]
    trials = [
        (n, "P", None, price, 0, 9000, units) for n, (price, units) in enumerate(offers)
    ]
    actual = pricing.recommend_prices(shop, make_df(scattered, "price_trials", trials))
    assert [row.recommended_price for row in actual.collect()] == [120]
    shuffled_scan = r"Exchange.*\n(?:.*(?:Project|Filter).*\n)*.*FileScan.*exposure"
    assert plans and not any(re.search(shuffled_scan, plan) for plan in plans)
