"""Shared similarity join helpers: bounded comparison tasks, link counts and connected components.

Documents with the same ``signature`` are exact duplicates and form a class, which is compared once.
A join assigns classes to candidate groups. Large groups are split into blocks, and each pair of
blocks is a cell compared by one task. Tasks never emit the matching pairs, only a link count per
class and one edge per class that preserves the connected components.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
)

from tillwise.functions.columns import zero_if_null
from tillwise.llm.corpus import stored
from tillwise.llm.workers import prepare_workers
from tillwise.operators.graph import connected_components

# Takes a cell's members, probe count and first target index, and yields each target with the earlier
# probes it matches. Probes come first; in a single-block cell every member is both probe and target.
FindLinks = Callable[[pa.Table, int, int], Iterable[tuple[int, np.ndarray]]]


def group_exact_duplicates(signatures_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``signature``, with its smallest ``doc_id`` and number of ``copies``.

    ``extra_columns`` must be functionally dependent on the signature.
    """
    grouped = signatures_df.dropna(subset=["doc_id", "signature"]).groupBy(
        "signature", *extra_columns
    )
    return stored(
        grouped.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )


def block_count(load: Column, load_per_block: int) -> Column:
    """Return an aggregate for a group's block count, targeting ``load_per_block`` on average."""
    return ceil(F.sum(load) / load_per_block).cast("int").alias("blocks")


def replicate_to_cells(members: DataFrame) -> DataFrame:
    """Replicate each member to every cell involving its block. Requires the ``blocks`` column."""
    own_block = pmod(F.hash("signature"), col("blocks"))
    other_block = col("other")
    return (
        members.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "cell",
            least(own_block, other_block).cast("long") * col("blocks")
            + greatest(own_block, other_block),
        )
        .withColumn("side", signum(own_block - other_block).cast("byte"))
        .drop("blocks", "other")
    )


def compare_cells(members: DataFrame, find_links: FindLinks) -> DataFrame:
    """Return each linked class's ``links`` count and ``root`` (smallest reachable id) per cell."""
    prepare_workers(members.sparkSession)

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("side")
        sides = cell["side"].to_numpy()
        n_probes = np.count_nonzero(sides <= 0)
        first_target = np.count_nonzero(sides < 0)
        has_pairs = n_probes and first_target < len(cell)
        return _tally_links(
            cell, find_links(cell, n_probes, first_target) if has_pairs else ()
        )

    added_columns = (col("doc_id").alias("root"), col("copies").alias("links"))
    schema = members.select("group", "signature", "doc_id", *added_columns).schema
    return stored(members.groupBy("group", "cell").applyInArrow(compare_cell, schema))


def with_components(
    signatures_df: DataFrame, classes_df: DataFrame, link_counts_df: DataFrame
) -> DataFrame:
    """Add ``component_id`` (the smallest reachable id) and ``n_links`` (the number of linked rows).

    Rows with a null id or signature have no links. Rows with the same id share a component.
    """
    intra_class_df = classes_df.select(
        "signature", "doc_id", (col("copies") - 1).alias("links")
    )
    totals_df = (
        intra_class_df.unionByName(link_counts_df.drop("group", "root"))
        .filter("links > 0")
        .groupBy("signature")
        .agg(F.min("doc_id").alias("first_copy"), F.sum("links").alias("n_links"))
    )
    vertices_df = stored(signatures_df.join(stored(totals_df), "signature", "left"))
    edges_df = (
        vertices_df.select("doc_id", "first_copy")
        .union(link_counts_df.select("doc_id", "root"))
        .dropna()
    )
    n_links = zero_if_null(when(col("doc_id").isNotNull(), col("n_links")))
    return connected_components(vertices_df, "doc_id", edges_df).select(
        *signatures_df.columns,
        col("component").alias("component_id"),
        n_links.alias("n_links")
    )


def _tally_links(
    cell: pa.Table, target_matches: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    ids = cell["doc_id"].to_numpy()
    copies = cell["copies"].to_numpy()
    link_counts = np.zeros(len(cell), np.int64)
    roots = np.arange(len(cell))
    for target, matches in target_matches:
        if len(matches):
            link_counts[target] += copies[matches].sum()
            link_counts[matches] += copies[target]
            roots_to_merge = np.append(roots[matches], roots[target])
            merge_mask = np.zeros(len(cell), bool)
            merge_mask[roots_to_merge] = True
            roots[merge_mask[roots]] = roots_to_merge[ids[roots_to_merge].argmin()]
    result = cell.select(["group", "signature", "doc_id"])
    result = result.append_column("root", pa.array(ids[roots])).append_column(
        "links", [link_counts]
    )
    return result.filter(link_counts > 0)
