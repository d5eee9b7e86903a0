"""SimHash fingerprints and near-duplicate search within a Hamming radius.

The search follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    count,
    explode,
    format_string,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.llm import linking
from tillwise.llm.corpus import stored, stores_result
from tillwise.llm.jaccard import jaccard_join
from tillwise.llm.words import WordIndex, iter_text_chunks
from tillwise.llm.workers import prepare_workers

FINGERPRINT_BITS = 64

# Texts with a Jaccard similarity of 0.8 mostly differ in 2 to 7 bits, but the tail is long.
NEAR_DUPLICATE_RADIUS = 14

# At a large radius the tables prune few pairs, so fingerprints are scanned in blocks of this size.
_WIDE_BLOCK_ROWS = 20_000
_INITIAL_BLOCKS = 4

# Enough passes to keep the exact check's shuffle files smaller than the corpus.
_CHECK_PASSES = 3
_FULL_WEIGHT_BYTES = 12
_BITS_OF_BYTE = (
    np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(np.float64)
)


def with_fingerprint(
    docs: DataFrame, text: ColumnOrName = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the 64-bit SimHash of the text as a long column.

    Each distinct word, with A-Z lowercased, votes for or against every bit according to its hash.
    Its weight grows with the logarithm of its count and with its length. Length is a proxy for
    rarity, so a fingerprint depends only on its text and is comparable across corpora. Ties resolve
    to 0, so null or empty text has fingerprint 0. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    return docs.withColumn(output_col, arrow_udf(_compute_fingerprints, "long")(text))


def hamming_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - bit_count(as_column(a).bitwiseXOR(as_column(b))) / FINGERPRINT_BITS


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return format_string("%016x", fingerprint)


@stores_result
def hamming_join(
    fingerprints: DataFrame, radius: int = 3, parts: int = 6, block_rows: int = 2000
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked when their fingerprints differ in at most ``radius`` bits. The bits are split
    into ``parts`` blocks, so a linked pair matches on at least ``parts - radius`` of them. Each
    combination of that many blocks is the key of one table, so every link is found in some table.
    More parts mean more tables but fewer rows per key. A task compares two sets of about
    ``block_rows`` distinct fingerprints at a time. Neither setting affects the result.

    Rows with a null id or fingerprint are never linked. Duplicate rows link to each other, and rows
    with the same id belong to the same component.
    """
    signatures, classes, link_counts = _search_tables(
        fingerprints, radius, parts, block_rows
    )
    linked = linking.with_components(signatures, classes, link_counts)
    return linked.withColumnRenamed("signature", "fingerprint")


@stores_result
def link_near_copies(
    docs: DataFrame,
    fingerprints: DataFrame,
    radius: int = NEAR_DUPLICATE_RADIUS,
    n: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``component_id`` and ``n_links`` per document.

    ``fingerprints`` must have a row for each of the ``docs``. Documents with a neighbour within
    ``radius`` bits are verified exactly by ``jaccard_join``, whose semantics for ``n``,
    ``threshold``, nulls and duplicate rows apply. Texts that only share vocabulary are therefore
    never linked, and a pair is missed only if one of the two has no neighbour within the radius.

    In a large corpus most fingerprints have such a neighbour, and finding them all takes an
    all-pairs comparison. The search is therefore limited to documents that pass the join's lossless
    prefix filter.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"Need 0 <= radius < {FINGERPRINT_BITS}")
    prefilter = partial(_filter_near_duplicate_candidates, fingerprints, radius)
    return jaccard_join(
        docs, n, threshold, passes=_CHECK_PASSES, screen=prefilter
    ).drop("n_shingles")


def _filter_near_duplicate_candidates(
    fingerprints: DataFrame, radius: int, candidates: DataFrame
) -> DataFrame:
    """Keep the candidates whose fingerprint is within ``radius`` bits of another document's.

    For nearly all candidates, their own ``root`` is such a document.
    """
    signatures = stored(
        fingerprints.select("doc_id", col("fingerprint").alias("signature")).dropna()
    )
    classes = linking.group_exact_duplicates(signatures)
    pairs = candidates.select("doc_id", "root").distinct().join(signatures, "doc_id")
    pairs = stored(pairs.join(signatures.toDF("root", "other"), "root", "left"))
    close_pairs = pairs.filter(
        f"doc_id != root and bit_count(signature ^ other) <= {radius}"
    )
    matched = close_pairs.select(explode(array("signature", "other"))).union(
        classes.filter("copies > 1").select("signature")
    )
    isolated = _find_isolated_signatures(
        stored(pairs.select("signature").subtract(matched)), classes, radius
    )
    matched_ids = stored(
        pairs.join(isolated, "signature", "left_anti").select("doc_id").distinct()
    )
    return candidates.join(matched_ids, "doc_id", "left_semi")


def _find_isolated_signatures(
    unmatched: DataFrame, classes: DataFrame, radius: int
) -> DataFrame:
    """Return the ``unmatched`` signatures that have no other class within the radius.

    The classes are hash-partitioned into blocks. Each pass scans more blocks than the last and only
    probes signatures that are still unmatched, so a search ends soon after its first hit. A task
    holds one block and roughly as many probes.
    """
    n_blocks = math.ceil(classes.count() / _WIDE_BLOCK_ROWS)
    n_scanned = 0
    bucketed = classes.select(
        "signature", pmod(xxhash64("signature"), n_blocks).alias("block")
    )

    def match_probes(cell: pa.Table) -> pa.Table:
        probes, targets = (
            cell.filter(pc.field("is_sought") == is_probe) for is_probe in (True, False)
        )
        target_values = targets["signature"].to_numpy().view(np.uint64)
        probe_values = probes["signature"].to_numpy().view(np.uint64)
        # Subtracting 1 wraps a distance of 0 around to 255, which excludes self-matches.
        hits = [
            (np.bitwise_count(target_values ^ value) - 1 < radius).any()
            for value in probe_values
        ]
        return probes.select(["signature"]).filter(np.array(hits, bool))

    while n_scanned < n_blocks and (
        n_batches := math.ceil(unmatched.count() / _WIDE_BLOCK_ROWS)
    ):
        first_block = n_scanned
        n_scanned = min(n_blocks, _INITIAL_BLOCKS * (n_scanned + 1))
        probes = unmatched.select(
            "signature",
            explode(sequence(lit(first_block), lit(n_scanned - 1))).alias("block"),
            pmod(F.hash("signature"), n_batches).alias("lot"),
            lit(True).alias("is_sought"),
        )
        targets = bucketed.filter(
            col("block").between(first_block, n_scanned - 1)
        ).select("*", explode(sequence(lit(0), lit(n_batches - 1))), lit(False))
        cells = probes.union(targets).groupBy("block", "lot")
        unmatched = stored(
            unmatched.subtract(cells.applyInArrow(match_probes, "signature long"))
        )
    return unmatched


def _search_tables(
    fingerprints: DataFrame, radius: int, parts: int, block_rows: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row signatures, their exact-duplicate classes, and link counts between classes."""
    if not 0 <= radius < parts <= FINGERPRINT_BITS:
        raise ValueError(f"Need 0 <= radius < parts <= {FINGERPRINT_BITS}")
    masks = _table_masks(radius, parts)
    signatures = stored(
        fingerprints.select("doc_id", col("fingerprint").alias("signature"))
    )
    classes = linking.group_exact_duplicates(signatures)

    tables = posexplode(array(*(lit(mask).cast("long") for mask in masks)))
    members = classes.select("*", tables.alias("table", "mask"))
    key = col("signature").bitwiseAND(col("mask"))
    members = members.withColumn("group", struct("table", key.alias("key"))).drop(
        "mask"
    )
    groups = members.groupBy("group").agg(
        linking.block_count(lit(1), block_rows), count("*").alias("size")
    )
    members = members.join(stored(groups.filter("size > 1").drop("size")), "group")

    cells = linking.replicate_to_cells(members)
    return (
        signatures,
        classes,
        linking.compare_cells(cells, partial(_find_links, radius, masks)),
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate([_compute_simhash(chunk) for chunk in iter_text_chunks(texts)])
    )


def _compute_simhash(texts: pa.Array) -> np.ndarray:
    words, n_docs = WordIndex(texts), len(texts)
    doc_indices = np.repeat(np.arange(n_docs) << 32, np.diff(words.bounds))
    doc_terms, counts = np.unique(doc_indices | words.terms, return_counts=True)
    doc_indices = doc_terms >> 32
    terms = doc_terms & 0xFFFFFFFF
    # The weights are integer-valued, so their sums are exact in any order.
    weights = (
        np.frexp(counts)[1]
        * np.minimum(words.lengths, float(_FULL_WEIGHT_BYTES))[terms]
    )
    # Aggregate the votes by byte value first, then expand them to individual bits.
    bin_offsets, bit_votes = doc_indices * 256, []
    for byte in (
        words.hashes.astype("<u8")
        .view(np.uint8)
        .reshape(-1, FINGERPRINT_BITS // 8)
        .T.copy()
    ):
        histogram = np.bincount(
            bin_offsets + byte[terms], weights, n_docs * 256
        ).reshape(n_docs, 256)
        bit_votes.append(histogram @ _BITS_OF_BYTE)
    majority_bits = (
        2 * np.hstack(bit_votes) > np.bincount(doc_indices, weights, n_docs)[:, None]
    )
    return np.packbits(majority_bits).view("<i8")


def _table_masks(radius: int, parts: int) -> list[int]:
    """Return each table's key bitmask (the leading bits of its permutation) as a signed integer."""
    bounds = (FINGERPRINT_BITS * part // parts for part in range(parts + 1))
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, parts - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_links(
    radius: int, masks: Sequence[int], cell: pa.Table, n_probes: int, first_target: int
):
    """Yield the pairs within the radius, skipping those that share a key in an earlier table."""
    fingerprints = cell["signature"].to_numpy().view(np.uint64)
    earlier_masks = np.array(masks[: cell["table"][0].as_py()], np.int64).view(
        np.uint64
    )
    for target in range(max(first_target, 1), len(cell)):
        differences = fingerprints[: min(target, n_probes)] ^ fingerprints[target]
        neighbours = np.flatnonzero(np.bitwise_count(differences) <= radius)
        yield target, neighbours[
            (differences[neighbours, None] & earlier_masks).all(axis=1)
        ]
