"""Check that the recommender avoids shuffling rows that cannot affect its output."""

from tests.comparing import assert_rows_equal
from tillwise.models import recommendations
from tillwise.sources.literals import create_literal_df


def test_single_occurrence_pairs_are_pruned_before_join(spark):
    baskets = [[0, 1], [0, 1], range(2, 30)]
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    history = create_literal_df(spark, lines, "order_id long, product_id long")
    sizes, counts = (history.groupBy(key).count() for key in history.columns)
    actual = recommendations._compute_pair_evidence(
        history, sizes, counts, recommendations.SHRINKAGE
    )
    assert_rows_equal(actual, [(0, 1, 2, 2), (1, 0, 2, 2)])


def test_popular_candidates_have_one_row_per_customer_and_page(spark):
    ranking = spark.range(1, 100).selectExpr("id AS product_id", "id AS position")
    schema = "customer_id string, product_id long, kinds long"
    owned = create_literal_df(spark, [("A", 3, 1), ("B", 50, 1)], schema)
    pages = recommendations._get_popular_candidates(owned, ranking, 10)
    first_page = [*range(1, 11)]
    second_page = [*range(11, 21)]
    actual = pages.selectExpr("customer_id", "sort_array(entries.product_id)")
    assert_rows_equal(
        actual, [("A", first_page), ("A", second_page), ("B", first_page)]
    )
