"""Exact co-occurrence of items in baskets, without expanding large baskets into all their pairs.

The input is always a stored table of distinct ``(basket, item)`` rows.

An ordinary basket, of at most ``bulk_size`` items, gives each item a bounded number of partners.
Bulk baskets are handled by prefix filtering, as in set-similarity joins: each item *rests* in its
few largest baskets, where it looks for no partners, and what it would have found there is
recovered by arithmetic. The largest baskets of all thus produce no pairs at any size. What is left
to do in a bulk basket is cut into blocks that spread over the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_position,
    array_repeat,
    array_size,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.functions.columns import is_true, zero_if_null
from tillwise.operators.frames import union_by_name
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.tiles import TiledEdges, symmetrize_edges
from tillwise.scratch import ScratchTable, materialize
from tillwise.session import map_concurrently, run_concurrently

BULK_SIZE = 32

_GRAPH_MAX_SKIPPED_BASKETS = 4
_ITEMS_PER_SALT = 50_000


def _item_salt(parts: Column) -> Column:
    return pmod(xxhash64("item"), parts)


def _explode_salts(parts: Column) -> Column:
    return explode(sequence(lit(0), parts - 1))


class _Baskets:
    """Basket members, each knowing the ``rests`` largest bulk baskets that hold its item.

    Rows with different values in the ``scope`` columns form separate sets of baskets.
    """

    def __init__(
        self, members: DataFrame, scope: Sequence[str], rests: int, bulk_size: int
    ):
        self._basket = ["basket", *scope]
        item = ["item", *scope]
        sizes = members.groupBy(*self._basket).agg(count("*").alias("size"))
        bulk = ScratchTable(sizes.filter(col("size") > bulk_size), baskets=count("*"))
        largest_first = sort_array(collect_list(struct("position", "basket")))["basket"]
        rest_places = (
            top_k_per_group(
                members.join(bulk.rows, self._basket), item, "size", "basket", rests
            )
            .groupBy(*item)
            .agg(largest_first.alias("rests_in"))
        )
        self._any_bulk = bool(bulk.metrics["baskets"])
        blocks = coalesce(ceil(col("size") / bulk_size**2), lit(1))
        self._members = (
            members.join(bulk.rows, self._basket, "left")
            .join(self._store_if_bulk(rest_places), item, "left")
            .withColumn("resting", is_true(array_contains("rests_in", col("basket"))))
            .withColumn("blocks", blocks)
        )

    def _store_if_bulk(self, rows: DataFrame) -> DataFrame:
        """Without bulk baskets, a result known to be empty lets the optimizer drop its uses."""
        return materialize(rows) if self._any_bulk else rows.limit(0)

    def bulk_members(self) -> DataFrame:
        """The stored members of bulk baskets, with ``size``, ``rests_in`` and ``resting``."""
        return self._store_if_bulk(self._members.filter(col("size").isNotNull()))

    def meetings(self) -> DataFrame:
        """Each member that is not resting, with every ``partner`` in its basket."""
        seekers = self._members.filter(~col("resting")).select(
            *self._basket,
            _explode_salts(col("blocks")).alias("block"),
            "item",
            "rests_in",
        )
        partners = self._members.select(
            *self._basket,
            _item_salt(col("blocks")).alias("block"),
            col("item").alias("partner"),
            col("resting").alias("partner_resting"),
            col("rests_in").alias("partner_rests_in"),
        )
        met = seekers.join(partners, [*self._basket, "block"])
        return met.filter(col("item") != col("partner"))


def frequent_itemsets(
    members: DataFrame, min_baskets: int, max_size: int, bulk_size: int = BULK_SIZE
) -> DataFrame:
    """Every set of 2 to ``max_size`` items that at least ``min_baskets`` baskets contain.

    Returns the sorted ``items`` and their number of ``baskets``. Sets grow one item at a time:
    the frequent pairs among the baskets that contain a ``stem`` are the frequent sets that are
    two items longer than it.
    """
    if min_baskets < 1 or max_size < 2:
        raise ValueError("min_baskets must be at least 1 and max_size at least 2")
    if max_size == 2:
        return _grow_itemsets(members, min_baskets, max_size, bulk_size)

    # Longer sets take several passes over pairs, which repays numbering the items and baskets.
    counts = members.groupBy("item").count().filter(col("count") >= min_baskets)
    items, baskets = run_concurrently(
        members.sparkSession,
        lambda: _with_unique_id(counts.select("item").orderBy("count"), "item_no"),
        lambda: _with_unique_id(
            members.groupBy("basket").count().filter("count > 1"), "basket_no"
        ),
    )
    numbered = (
        members.join(items, "item")
        .join(baskets, "basket")
        .select("basket_no", "item_no")
    )
    found = _grow_itemsets(
        materialize(numbered.toDF("basket", "item")), min_baskets, max_size, bulk_size
    )
    return (
        found.select(
            col("items").alias("numbers"), "baskets", explode("items").alias("item_no")
        )
        .join(items, "item_no")
        .groupBy("numbers", "baskets")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "baskets")
    )


def _with_unique_id(rows: DataFrame, name: str) -> DataFrame:
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


def _grow_itemsets(
    members: DataFrame, min_baskets: int, max_size: int, bulk_size: int
) -> DataFrame:
    members = members.withColumn("stem", array_repeat("item", 0))
    found = []
    for size in range(2, max_size + 1):
        meetings = _generate_pair_occurrences(members, min_baskets, bulk_size)
        stored = ScratchTable(meetings) if size < max_size else None
        pairs = ScratchTable(
            (stored.rows if stored else meetings)
            .groupBy("stem", "a", "b", "both_rest_in")
            .agg(
                (count("*") + zero_if_null(array_size("both_rest_in"))).alias("baskets")
            )
            .filter(col("baskets") >= min_baskets),
            size=count("*"),
        )
        items = concat("stem", array("a", "b")).alias("items")
        found.append(pairs.rows.select(items, "baskets"))
        if not (stored and pairs.metrics["size"]):
            break
        members = materialize(_extend_prefixes(stored.rows, pairs.rows))
        stored.discard()
    return union_by_name(found)


def _generate_pair_occurrences(
    members: DataFrame, min_baskets: int, bulk_size: int
) -> DataFrame:
    """One row per pair ``a < b`` and basket that holds it, except where both items rest.

    Items rest in fewer than ``min_baskets`` baskets, so every frequent pair is seen somewhere,
    and ``both_rest_in`` names the baskets in which it was not.
    """
    meetings = _Baskets(members, ["stem"], min_baskets - 1, bulk_size).meetings()
    return meetings.filter(
        col("partner_resting") | (col("item") < col("partner"))
    ).select(
        "stem",
        "basket",
        least("item", "partner").alias("a"),
        greatest("item", "partner").alias("b"),
        array_intersect("rests_in", "partner_rests_in").alias("both_rest_in"),
    )


def _extend_prefixes(meetings: DataFrame, frequent: DataFrame) -> DataFrame:
    """The baskets of the frequent pairs, with each pair's first item moved into the stem."""
    pair = ["b", "a", "stem"]
    seen = meetings.join(frequent, pair, "left_semi").select(*pair, "basket")
    unseen = frequent.select(*pair, explode("both_rest_in").alias("basket"))
    return seen.unionByName(unseen).select(
        array_append("stem", col("a")).alias("stem"), "basket", col("b").alias("item")
    )


class _BulkNeighbours:
    """Which items share a bulk basket.

    Items that are in the same bulk baskets are twins, and one ``leader`` stands for them all, so
    that any number of equal baskets is as cheap as one. Among the leaders, a basket in which one
    rests is counted from its overlap with that leader's larger baskets.
    """

    def __init__(self, members: DataFrame, bulk_size: int):
        digests = (bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2))
        signed = materialize(
            members.groupBy("item").agg(array(*digests).alias("signature"))
        )
        twins = materialize(
            signed.groupBy("signature").agg(
                F.min("item").alias("leader"), count("*").alias("twins")
            )
        )
        self._leaders = signed.join(twins, "signature").select("item", "leader")
        self._twins = twins.select(col("leader").alias("partner"), "twins")
        self._members = materialize(
            members.select("basket", col("item").alias("partner")).join(
                self._twins, "partner"
            )
        )
        leading = self._members.select("basket", col("partner").alias("item"))
        baskets = _Baskets(leading, [], _GRAPH_MAX_SKIPPED_BASKETS, bulk_size)
        self._resting = baskets.bulk_members().filter("resting")
        # The leaders that each one meets, itself included, other than in the baskets it rests in.
        met = (
            baskets.meetings()
            .select("item", "partner")
            .union(twins.select("leader", "leader"))
        )
        self._met = materialize(self._beyond_rests(met.distinct()))

    def counts(self) -> DataFrame:
        """Each ``item`` of a bulk basket with its number of ``neighbours`` in such baskets."""
        rank = array_position("rests_in", col("basket")).cast("int")
        resting = self._resting.withColumn("larger", F.slice("rests_in", 1, rank - 1))
        case = ["basket", "larger"]
        new = self._outside(
            resting.select(*case).distinct().join(self._members, "basket"), "larger"
        )
        implied = resting.join(
            new.groupBy(*case).agg(F.sum("twins").alias("twins")), case
        )
        reached = union_by_name([implied, self._met.join(self._twins, "partner")])
        totals = reached.groupBy(col("item").alias("leader")).agg(
            F.sum("twins").alias("reach")
        )
        neighbours = (col("reach") - 1).alias("neighbours")
        return self._leaders.join(materialize(totals), "leader").select(
            "item", neighbours
        )

    def strangers(self, pairs: DataFrame) -> DataFrame:
        """The ``item`` of each ``(item, partner)`` pair that shares no bulk basket."""
        led = (
            pairs.select(col("item").alias("one"), col("partner").alias("other"))
            .join(self._leaders.toDF("one", "item"), "one", "left")
            .join(self._leaders.toDF("other", "partner"), "other", "left")
            .withColumns(
                {
                    "item": coalesce("item", "one"),
                    "partner": coalesce("partner", "other"),
                }
            )
        )
        unmet = self._beyond_rests(
            led.join(self._met, ["item", "partner"], "left_anti")
        )
        return unmet.select(col("one").alias("item"))

    def _beyond_rests(self, pairs: DataFrame) -> DataFrame:
        places = self._resting.filter(col("basket") == col("rests_in")[0])
        placed = pairs.join(places.select("item", "rests_in"), "item", "left")
        return self._outside(placed, "rests_in").drop("rests_in")

    def _outside(self, rows: DataFrame, baskets: str) -> DataFrame:
        """The rows whose ``partner`` is in none of the few baskets of an array column."""
        members = self._members.select("basket", "partner").toDF("probed", "member")
        for place in range(_GRAPH_MAX_SKIPPED_BASKETS):
            found = (get(baskets, place) == col("probed")) & (
                col("partner") == col("member")
            )
            rows = rows.join(members, found, "left_anti")
        return rows


class CooccurrenceGraph:
    """Items as nodes, joined with the number of baskets that they share as the weight.

    Only ordinary baskets are stored as edges, fewer than ``bulk_size`` per member. What flows through
    a bulk basket is its total less a member's own value.
    """

    def __init__(self, members: DataFrame, bulk_size: int = BULK_SIZE):
        self._bulk_size = bulk_size
        sizes = members.groupBy("basket").agg(count("*").alias("size"))
        bulk = materialize(sizes.filter(col("size") > bulk_size))
        ordinary = members.join(bulk, "basket", "left_anti").groupBy("basket")
        edges = (
            ordinary.agg(collect_list("item").alias("items"))
            .select("items", explode("items").alias("item"))
            .select("item", explode("items").alias("partner"))
            .filter(col("item") < col("partner"))
            .groupBy("item", "partner")
            .agg(count("*").alias("weight"))
        )
        self._bulk, self._edges = map_concurrently(
            members.sparkSession, materialize, [members.join(bulk, "basket"), edges]
        )
        self._tiled = TiledEdges(self._edges)

    def nodes(self) -> DataFrame:
        """Each ``node`` that has a neighbour, with its ``neighbours`` and total edge ``weight``."""
        in_bulk = _BulkNeighbours(self._bulk, self._bulk_size)
        doubtful = symmetrize_edges(self._possibly_in_bulk())
        parts = [
            in_bulk.counts(),
            symmetrize_edges(self._edges).select(
                "item", "weight", lit(1).alias("neighbours")
            ),
            doubtful.select("item", lit(-1).alias("neighbours")),
            in_bulk.strangers(doubtful).withColumn("neighbours", lit(1)),
            self._bulk.select("item", (col("size") - 1).alias("weight")),
        ]
        return (
            union_by_name(parts)
            .groupBy(col("item").alias("node"))
            .agg(
                F.sum("neighbours").alias("neighbours"), F.sum("weight").alias("weight")
            )
        )

    def inflows(self, values: DataFrame) -> DataFrame:
        """``(node, value)`` rows that add up to the weighted sum of each node's neighbours."""
        in_bulk = self._bulk.join(values.withColumnRenamed("node", "item"), "item")
        # A giant basket's total is copied once per salt, so that many tasks hand it back.
        salts = ceil(col("size") / _ITEMS_PER_SALT)
        totals = (
            in_bulk.groupBy("basket", "size")
            .agg(F.sum("value").alias("total"))
            .select("basket", "total", _explode_salts(salts).alias("salt"))
        )
        implied = in_bulk.withColumn("salt", _item_salt(salts)).join(
            totals, ["basket", "salt"]
        )
        through_bulk = implied.select("item", col("total") - col("value"))
        return self._tiled.inflows(values).union(through_bulk)

    def _possibly_in_bulk(self) -> DataFrame:
        """The edges whose ends may also share a bulk basket, and so be counted there already.

        Each bulk basket sets one of 64 bits in the ``marks`` of its items.
        """
        bit = expr("shiftleft(1L, pmod(hash(basket), 64))")
        marks = materialize(self._bulk.groupBy("item").agg(bit_or(bit).alias("marks")))
        marked = self._edges.join(marks, "item").join(
            marks.toDF("partner", "others"), "partner"
        )
        return materialize(
            marked.filter("(marks & others) != 0").select("item", "partner")
        )
