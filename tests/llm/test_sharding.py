"""Test Hilbert curve indexing and shard assignment. All texts are synthetic."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, md5, pmod

from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus
from tillwise.llm.sharding import assign_shards, hilbert_index, write_shards
from tillwise.sources.literals import create_literal_df


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    cells = product(range(2**bits), repeat=len(axes))
    grid_df = create_literal_df(spark, cells, ", ".join(f"{axis} int" for axis in axes))
    curve = sorted(
        to_tuples(
            grid_df.select(hilbert_index([*map(col, axes)], bits).alias("n"), "*")
        )
    )
    assert [row[0] for row in curve] == list(range(2 ** (bits * len(axes))))
    assert {
        sum(abs(p - q) for p, q in zip(a[1:], b[1:])) for a, b in pairwise(curve)
    } == {1}
    first_orthant = curve[: len(curve) // 2 ** len(axes)]
    assert max(max(row[1:]) for row in first_orthant) < 2 ** (bits - 1)


@pytest.mark.parametrize("law", ["bytes", "rows"])
def test_shards_are_balanced_and_in_hilbert_order_despite_skew(scattered, law):
    rng = random.Random(1)
    doc_texts = [*EDGE_CASE_TEXTS, *("é" * rng.randrange(200) for _ in range(600))]
    rows = [
        (doc_id, text, rng.choice(["a", "b", "c", None]))
        for doc_id, text in enumerate(doc_texts)
    ]
    rows += [(doc_id, "copy", "a") for doc_id in [*range(1000, 1300), None, None, 7, 7]]
    docs = make_corpus(scattered, rows)
    result = assign_shards(docs, ["source", "n_chars"], 7, law)
    assert_rows_equal(result.select(docs.columns), to_tuples(docs))

    ordered_rows = result.orderBy("shard", "slot").collect()
    shard_weights = defaultdict(list)
    for row in ordered_rows:
        assert row.slot == len(shard_weights[row.shard])
        shard_weights[row.shard].append(
            len((row.text or "").encode()) + 8 if law == "bytes" else 1
        )
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(ordered_rows))
    mean_shard_weight = sum(map(sum, shard_weights.values())) / 7
    max_row_weight = max(map(max, shard_weights.values()))
    assert [*shard_weights] == [*range(7)] and all(
        abs(sum(x) - mean_shard_weight) < max_row_weight for x in shard_weights.values()
    )


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    skewed_col = exp(pmod(F.hash("id"), 1000) / 50)
    docs = spark.range(8000).select(
        col("id").alias("doc_id"),
        skewed_col.alias("x"),
        md5(col("id").cast("string")).alias("y"),
    )
    write_shards(assign_shards(docs, ["x", "y"], 64, "rows"), str(tmp_path / "shards"))
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert shards_df.count() == 8000
    for axis, value in (("x", 30.0), ("y", "b")):
        in_range = lit(value).between(F.min(axis), F.max(axis)).alias("covers")
        assert shards_df.groupBy("shard").agg(in_range).filter("covers").count() <= 16


def test_handles_fewer_rows_than_shards_with_oversized_document(spark):
    docs = make_corpus(spark, [(1, "a"), (2, "b" * 2_000_000), (3, None)])
    result = assign_shards(docs, ["n_chars"], 24).select("doc_id", "shard", "slot")
    assert_rows_equal(result, [(3, 0, 0), (1, 0, 1), (2, 12, 0)])


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = texts.with_conflicting_columns(make_corpus(spark, [(1, "some text")]))
    texts.assert_columns_preserved(
        assign_shards(docs, ["source", "count"], 2), "shard", "slot"
    )
    assert assign_shards(docs.limit(0), ["source"], 2).isEmpty()
