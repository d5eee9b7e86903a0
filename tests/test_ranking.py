"""Compare distributed rankings over multiple range partitions with single-partition equivalents."""

import random
import statistics
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, ntile

from tests.comparing import assert_rows_equal, to_tuples
from tillwise.operators import ranking
from tillwise.sources.literals import create_literal_df


def make_rows_with_ties(size: int) -> list[tuple]:
    rng = random.Random(size)
    return [
        (
            f"k{n}",
            rng.choice([None, 1, 1, 1, 2, 7]),
            Decimal(rng.randint(-300, 900)) / 100,
        )
        for n in range(size)
    ]


def make_ranking_df(spark, rows):
    return create_literal_df(
        spark, rows, "key string, tied bigint, amount decimal(12,2)"
    ).repartition(3)


@pytest.mark.parametrize(
    ("size", "tiles"), [(0, 4), (1, 4), (4, 4), (7, 10), (203, 4), (9, 1)]
)
def test_global_ntile_matches_window_ntile(scattered, size, tiles):
    df = make_ranking_df(scattered, make_rows_with_ties(size))
    for measure in (-col("tied"), col("amount")):
        expected = ntile(tiles).over(Window.orderBy(measure, "key"))
        actual = ranking.global_ntile(df, measure, "key", tiles)
        assert all(a == b for a, b in to_tuples(df.select(actual, expected)))


def test_global_ntile_handles_boundary_within_nulls(scattered):
    df = make_ranking_df(
        scattered, [(key, None, None) for key in "abc"] + [("A", 1, None)]
    )
    actual = df.select("key", ranking.global_ntile(df, "tied", "key", 2))
    assert_rows_equal(actual, [("a", 1), ("b", 1), ("c", 2), ("A", 2)])


def test_positions_and_running_totals_continue_across_partitions(scattered):
    rows = make_rows_with_ties(150)
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    totals = list(accumulate(row[2] for row in sorted_rows))
    expected = [
        (*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(sorted_rows)
    ]
    order_by = [desc("amount"), "key"]
    assert_rows_equal(
        ranking.with_running_total(
            make_ranking_df(scattered, rows), order_by, "amount"
        ),
        expected,
    )
    assert_rows_equal(
        ranking.with_position(make_ranking_df(scattered, rows), order_by),
        [r[:4] for r in expected],
    )


def test_group_medians_are_exact(scattered):
    rows = [
        *make_rows_with_ties(101),
        ("single", 8, Decimal(3)),
        ("x", 9, Decimal(1)),
        ("y", 9, Decimal(2)),
    ]
    expected = [
        (group, statistics.median(row[2] for row in rows if row[1] == group))
        for group in {row[1] for row in rows}
    ]
    df_with_null = make_ranking_df(scattered, [*rows, ("blank", 9, None)])
    assert_rows_equal(
        ranking.group_medians(df_with_null, "tied", {"median": "amount"}), expected
    )
