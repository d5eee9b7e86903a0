"""Tests that task count, rather than task size, scales with the size of the store."""

import re
from pathlib import Path

import pytest

from tillwise import read_shop, session
from tillwise.queries import dashboard
from tillwise.reports import quality, sales, slices

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Steps whose tasks hold an in-memory entry for nearly every input row.
STEPS = {
    "saved_filter_kpis": dashboard.saved_filter_kpis,
    "sales_cube": lambda spark, store: slices.sales_cube(read_shop(spark, store)),
    "product_sales": lambda spark, store: sales.product_sales(read_shop(spark, store)),
    "broken_keys": lambda spark, store: quality.broken_keys(read_shop(spark, store)),
    "implausible_orders": lambda spark, store: quality.implausible_orders(
        read_shop(spark, store)
    ),
}


@pytest.fixture
def untuned(spark, monkeypatch):
    """Return an untuned session, with a tiny target partition size to simulate a large store."""
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 200, raising=False)
    return spark.newSession()


@pytest.mark.parametrize("step", STEPS.values(), ids=STEPS)
def test_shuffle_partitions_scale_with_store_size(
    untuned, golden_store, awkward_store, step
):
    for store in (golden_store, awkward_store):
        store_bytes = sum(
            path.stat().st_size for path in Path(store).glob("shop_*.parquet")
        )
        plan = step(untuned, store)._jdf.queryExecution().executedPlan().toString()
        partition_counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
        assert set(map(int, partition_counts)) == {store_bytes // 200}
        assert untuned.conf.get(ADVISORY_PARTITION_SIZE_CONF) == "8m"


def test_preserves_user_partition_config(untuned, awkward_store):
    user_conf = {INITIAL_PARTITIONS_CONF: "3", ADVISORY_PARTITION_SIZE_CONF: "1g"}
    for key, value in user_conf.items():
        untuned.conf.set(key, value)
    read_shop(untuned, awkward_store)
    assert {key: untuned.conf.get(key) for key in user_conf} == user_conf
