"""Weighted neighbour aggregation for iterative graph jobs that reuse the same edges.

Joining values to edge rows shuffles every edge twice per iteration: for the join and for the
aggregation. Instead, nodes are hash-partitioned into bands, and the edges between two bands are
encoded once as a tile (an adjacency matrix block) of band-local indices. In each iteration, a tile
receives its two bands' values as dense vectors and returns their partial sums.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
)

from tillwise.scratch import ScratchTable, materialize

EDGES_PER_TILE = 1_000_000

_NODES_PER_BAND = 1_000_000
_EDGES_PER_ROW = 256

# Above this many values per edge, shuffling a tile's band vectors costs more than plain edge rows.
_MAX_VALUES_PER_EDGE = 4

_TILE_KEYS = ("low", "high")
_TILE_SCHEMA = (
    "low int, high int, in_low array<int>, in_high array<int>, weight array<double>"
)
_BAND_SCHEMA = "band int, values array<double>"


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions between ``item`` and ``partner``."""
    reversed_edges = edges.withColumns({"item": col("partner"), "partner": col("item")})
    return edges.unionByName(reversed_edges)


class TiledEdges:
    """Materialized undirected edges, each listed once as ``item``, ``partner`` and ``weight``."""

    def __init__(self, edges: DataFrame):
        endpoints = edges.select(explode(array("item", "partner")).alias("node"))
        nodes = ScratchTable(endpoints.distinct(), size=count("*"))
        n_nodes = nodes.metrics["size"]
        n_edges = edges.count()
        bands_for_edges = math.sqrt(2 * n_edges / EDGES_PER_TILE)
        self._bands = math.ceil(max(bands_for_edges, n_nodes / _NODES_PER_BAND))
        self._edges, self._tiles = edges, None
        if 0 < n_nodes * self._bands <= _MAX_VALUES_PER_EDGE * n_edges:
            banded = nodes.rows.withColumn("band", pmod(F.hash("node"), self._bands))
            local_index = (
                row_number().over(Window.partitionBy("band").orderBy("node")) - 1
            )
            node_index = ScratchTable(
                banded.withColumn("place", local_index), last=F.max("place")
            )
            self._places = node_index.rows
            self._width = node_index.metrics["last"] + 1
            self._tiles = materialize(self._packed())

    def inflows(self, values: DataFrame) -> DataFrame:
        """Return ``(node, value)`` rows that, summed by node, give its weighted neighbour sum."""
        if self._tiles is None:
            joined = symmetrize_edges(self._edges).join(
                values.withColumnRenamed("node", "partner"), "partner"
            )
            return joined.select("item", col("weight") * col("value")).toDF(
                "node", "value"
            )
        width = self._width

        def to_dense_vector(band: pa.Table) -> pa.Table:
            vector = np.bincount(
                band["place"].to_numpy(), band["value"].to_numpy(), width
            )
            return pa.table({"band": band["band"][:1], "values": [vector]})

        def multiply_tile(key: tuple, tile: pa.Table, bands: pa.Table) -> pa.Table:
            vectors = {
                band.as_py(): vector.values.to_numpy()
                for band, vector in zip(bands["band"], bands["values"])
            }
            low, high = (band.as_py() for band in key)
            low_idx, high_idx, weight = (
                tile[name].combine_chunks().flatten().to_numpy()
                for name in ("in_low", "in_high", "weight")
            )
            sums = [
                np.bincount(
                    dst_idx, weight * vectors.get(band, np.zeros(width))[src_idx], width
                )
                for dst_idx, src_idx, band in (
                    (low_idx, high_idx, high),
                    (high_idx, low_idx, low),
                )
            ]
            sums = pa.array([band_sums.astype(np.float64) for band_sums in sums])
            return pa.table({"band": pa.array([low, high], pa.int32()), "values": sums})

        indexed_values = (
            values.dropna().join(self._places, "node").select("band", "place", "value")
        )
        replicated_vectors = (
            indexed_values.groupBy("band")
            .applyInArrow(to_dense_vector, _BAND_SCHEMA)
            .withColumn("other", explode(sequence(lit(0), lit(self._bands - 1))))
            .withColumns(
                {"low": least("band", "other"), "high": greatest("band", "other")}
            )
        )
        return (
            self._tiles.groupBy(*_TILE_KEYS)
            .cogroup(replicated_vectors.groupBy(*_TILE_KEYS))
            .applyInArrow(multiply_tile, _BAND_SCHEMA)
            .repartition("band")
            .select("band", posexplode("values").alias("place", "value"))
            .groupBy("band", "place")
            .agg(F.sum("value").alias("value"))
            .join(self._places, ["band", "place"])
            .select("node", "value")
        )

    def _packed(self) -> DataFrame:
        """Pack each tile's edges into chunked arrays of band-local endpoint indices and weights."""

        def pack_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("in_low")
            offsets = pa.array(
                [*range(0, len(tile), _EDGES_PER_ROW), len(tile)], pa.int32()
            )
            chunks = {
                name: pa.ListArray.from_arrays(offsets, tile[name].combine_chunks())
                for name in ("in_low", "in_high", "weight")
            }
            return pa.table(
                {name: tile[name][: len(offsets) - 1] for name in _TILE_KEYS} | chunks
            )

        node_index = self._places.select("node", struct("band", "place"))
        low = least("one", "other")
        high = greatest("one", "other")
        return (
            self._edges.join(node_index.toDF("item", "one"), "item")
            .join(node_index.toDF("partner", "other"), "partner")
            .select(
                low.band, high.band, low.place, high.place, col("weight").cast("double")
            )
            .toDF(*_TILE_KEYS, "in_low", "in_high", "weight")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(pack_tile, _TILE_SCHEMA)
        )
