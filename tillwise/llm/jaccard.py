"""An exact Jaccard self-join on word n-grams, using prefix trees over globally ordered sets.

1. The first scan learns a global shingle order, rarest first (``shingles``).
2. A second scan reduces each document to a signature and a prefix of its sorted shingle set. Two
   similar sets must share a prefix shingle.
3. Sets that share a prefix shingle form a candidate group, identified by its smallest member. Near
   duplicates share many shingles but few group ids, so each set joins few groups, and most none.
4. Each cell of a group (``linking``) builds a tree of those prefixes and traverses it
   (``prefix_tree``). This prunes sets that only share a passage.
5. Only the remaining candidates are fully shingled and verified with a full traversal.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.llm import linking
from tillwise.llm.corpus import stored, stored_table, stores_result, unique_column_name
from tillwise.llm.prefix_tree import find_candidate_sets
from tillwise.llm.shingles import ShingleOrder
from tillwise.llm.words import word_hashes
from tillwise.llm.workers import text_udf
from tillwise.operators.frames import union_by_name

# Minimum load that a set adds to a block, regardless of its size. Limits the pairs per cell.
_MIN_LOAD = 500

_SUMMARY_SCHEMA = "struct<signature binary, n_shingles long, prefix array<long>, size_classes array<long>>"
_SHINGLE_SET_SCHEMA = "struct<signature binary, tokens array<long>>"


@stores_result
def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 500_000,
    *,
    passes: int = 1,
    screen: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Each text becomes a set of ``n``-word shingles, with A-Z lowercased; shorter texts yield one
    shingle. Two rows are linked when their Jaccard similarity is at least ``threshold``, compared as
    exact fractions. Shingles are identified by 56-bit hashes. ``component_id`` is the smallest id
    in the connected component. Each task compares two blocks of about ``block_shingles`` shingles
    at a time. Shingles, texts and cells are shuffled in ``passes`` batches, and more passes reduce
    peak disk usage. Neither setting affects the result.

    ``screen`` optionally filters candidates before full verification. It receives rows with a
    ``doc_id`` and the ``root`` id of their candidate cluster, and returns the rows to keep.

    Blank texts have no links. Rows with a null id have no links and a null component. Duplicate
    rows are linked to each other, and rows with the same id belong to the same component.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be in (0, 1]"
        )
    if passes < 1:
        raise ValueError("There must be at least one pass")
    spark = docs.sparkSession
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select("doc_id", "text")
    order = ShingleOrder.learn(docs, n)

    summary_udf = text_udf(
        spark,
        partial(_summarise_shingles, order, min_similarity),
        _SUMMARY_SCHEMA,
        word_hashes,
    )
    summary_table = stored_table(
        docs.select("doc_id", summary_udf("text").alias("s")).select("doc_id", "s.*")
    )
    summaries_df = summary_table.rows
    signatures_df = stored(summaries_df.select("doc_id", "signature", "n_shingles"))
    classes_df = linking.group_exact_duplicates(signatures_df, "n_shingles")
    members = _with_blocks(
        _assign_candidate_groups(summaries_df, classes_df, passes), block_shingles
    )
    prefixes_df = summaries_df.select("signature", col("prefix").alias("tokens"))
    candidates_df = _tally_cell_links(members, prefixes_df, min_similarity, passes)
    summary_table.discard()
    if screen:
        candidates_df = screen(candidates_df)

    candidate_classes_df = candidates_df.groupBy("signature").agg(
        collect_set("group").alias("groups")
    )
    candidate_classes_df = stored(classes_df.join(candidate_classes_df, "signature"))
    shingle_udf = text_udf(
        spark, partial(_build_shingle_set, order), _SHINGLE_SET_SCHEMA, word_hashes
    )
    batches = (
        df.join(candidate_classes_df, "doc_id", "left_semi")
        for df in _split_by_key_hash(docs, "doc_id", passes)
    )
    sets_df = union_by_name(
        stored(df.select(shingle_udf("text").alias("s")).select("s.*"))
        for df in batches
    )
    link_counts_df = _tally_cell_links(
        _with_blocks(candidate_classes_df, block_shingles),
        sets_df,
        min_similarity,
        passes,
    )
    return linking.with_components(signatures_df, classes_df, link_counts_df).drop(
        "signature"
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id per ``jaccard_join`` component.

    Ties on id are broken by keeping the text that sorts last. All rows with a null id are kept.
    """
    duplicates_df = (
        jaccard_join(docs, n, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduped_df = docs.filter("doc_id is not null").join(
        stored(duplicates_df), "doc_id", "left_anti"
    )
    rank_col = unique_column_name(docs, "place")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    deduped_df = (
        deduped_df.withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.filter("doc_id is null").unionByName(deduped_df)


def _split_by_key_hash(
    df: DataFrame, key: ColumnOrName, n_buckets: int
) -> list[DataFrame]:
    """Hash-partition ``df`` by ``key`` into ``n_buckets`` DataFrames."""
    return [
        df.filter(pmod(xxhash64(key), n_buckets) == bucket)
        for bucket in range(n_buckets)
    ]


def _assign_candidate_groups(
    summaries_df: DataFrame, classes_df: DataFrame, passes: int
) -> DataFrame:
    """Return the duplicate classes that share a blocking key, with their candidate ``groups``.

    A blocking key combines a prefix shingle with a size class. Each set emits its own size class and
    those of smaller sets it could match, so sets of very different sizes are not paired.
    """
    signature_hash = xxhash64("signature").alias("name")
    keys_df = (
        summaries_df.select(
            signature_hash, "prefix", explode("size_classes").alias("size_class")
        )
        .select("name", "size_class", explode("prefix").alias("shingle"))
        .select("name", expr("shingle ^ size_class").alias("key"))
    )
    memberships_df = union_by_name(
        _get_group_memberships(df) for df in _split_by_key_hash(keys_df, "key", passes)
    )
    assignments_df = memberships_df.groupBy("name").agg(
        collect_set("group").alias("groups")
    )
    return stored(
        classes_df.select("*", signature_hash).join(assignments_df, "name").drop("name")
    )


def _get_group_memberships(keys_df: DataFrame) -> DataFrame:
    """Return distinct (``name``, ``group``) pairs for blocking keys shared by multiple sets."""
    shared_keys_df = keys_df.groupBy("key").agg(
        F.min("name").alias("group"), F.max("name").alias("last")
    )
    shared_keys_df = stored(
        shared_keys_df.filter(col("group") != col("last")).drop("last")
    )
    return stored(
        keys_df.join(shared_keys_df.hint("shuffle_hash"), "key")
        .select("name", "group")
        .distinct()
    )


def _with_blocks(classes_df: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per class and ``group`` that must compare it, with the group's block count."""
    members = classes_df.withColumn("group", explode("groups"))
    # Each pair is compared in the first group that contains both sets. A group can be skipped if
    # all its members have the same, earlier first group.
    first_group = array_min("groups")
    groups_df = members.groupBy("group").agg(
        linking.block_count(greatest("n_shingles", lit(_MIN_LOAD)), block_shingles),
        (
            (F.min(first_group) < F.max(first_group))
            | (F.min(first_group) == col("group"))
        ).alias("has_work"),
    )
    earlier_groups = F.filter("groups", lambda group_id: group_id < col("group"))
    members = members.withColumn("earlier_groups", earlier_groups).drop("groups")
    return members.join(stored(groups_df.filter("has_work").drop("has_work")), "group")


def _tally_cell_links(
    members: DataFrame, sets_df: DataFrame, threshold: Fraction, passes: int
) -> DataFrame:
    """Count links in all cells, in batches because each set is replicated to all of its cells."""
    cells_df = linking.replicate_to_cells(
        members.join(sets_df.dropDuplicates(["signature"]), "signature")
    )
    batches = _split_by_key_hash(cells_df, struct("group", "cell"), passes)
    return union_by_name(
        linking.compare_cells(df, partial(_find_links, threshold)) for df in batches
    )


def _summarise_shingles(
    order: ShingleOrder, threshold: Fraction, words: np.ndarray
) -> tuple:
    signature, shingles = _build_shingle_set(order, words)
    size = len(shingles)
    if not size:
        return None, 0, None, None
    min_overlap = math.ceil(threshold * size)
    size_classes = range(min_overlap.bit_length() // 2, size.bit_length() // 2 + 1)
    return (
        signature,
        size,
        shingles[: size - min_overlap + 1].copy(),
        list(size_classes),
    )


def _build_shingle_set(
    order: ShingleOrder, words: np.ndarray
) -> tuple[bytes, np.ndarray]:
    shingles = order.sorted_set_of(words)
    return xxhash.xxh3_128_digest(shingles), shingles.view(np.int64)


def _find_links(threshold: Fraction, cell: pa.Table, n_probes: int, first_target: int):
    """Yield prefix tree matches, skipping pairs that share an earlier group."""
    sets = [tokens.values.to_numpy().view(np.uint64) for tokens in cell["tokens"]]
    sizes = cell["n_shingles"].to_numpy()
    earlier_groups = cell["earlier_groups"].combine_chunks()
    group_ids = earlier_groups.flatten().to_numpy()
    row_indices = pc.list_parent_indices(earlier_groups).to_numpy()
    for target, matches in find_candidate_sets(
        sets, sizes, n_probes, first_target, threshold
    ):
        is_new = np.ones(len(sets), bool)
        is_new[row_indices[np.isin(group_ids, group_ids[row_indices == target])]] = (
            False
        )
        yield target, matches[is_new[matches]]
