"""Connected components and PageRank on undirected graphs held in DataFrames.

Each iteration is written to scratch space, which truncates lineage and survives executor loss. No
step collects a node's neighbours: high-degree nodes only pass through aggregations with a map-side
combine, and through joins between materialized tables, whose skewed keys Spark splits.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.operators.frames import union_by_name
from tillwise.scratch import ScratchTable

_MAX_PAGERANK_STEPS = 200

Inflows = Callable[[DataFrame], DataFrame]


def connected_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` (the smallest key in it) and ``component_size``.

    ``edges`` has two columns of node keys. An isolated node forms its own component.
    """
    stars = _collapse_to_stars(edges.toDF("a", "b"))
    roots = stars.filter(col("lowest").isNull()).select(
        col("node").alias("root"), (col("children") + 1).alias("size")
    )
    node_roots = stars.select(
        col("node").alias(key), coalesce("lowest", "node").alias("root")
    )
    return nodes.join(node_roots.join(roots, "root"), key, "left").select(
        *nodes.columns,
        coalesce("root", key).alias("component"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def _materialize_edges(
    df: DataFrame, src: ColumnOrName, dst: ColumnOrName
) -> ScratchTable:
    """Materialize distinct edges, directed from larger key to smaller, dropping self-loops."""
    edges = df.select(
        greatest(src, dst).alias("child"), least(src, dst).alias("parent")
    )
    return ScratchTable(edges.filter(col("child") != col("parent")).distinct())


def _collapse_to_stars(input_edges: DataFrame) -> DataFrame:
    """Rewire the graph until each node's only edge points to the smallest node of its component.

    Each iteration redirects a node's edge from its ``lowest`` parent to its grandparent (pointer
    jumping), which halves every chain. Its other edges are moved to the lowest parents of both
    endpoints, which merges trees. The number of edges never grows. Returns every non-isolated
    ``node`` with its ``lowest`` parent (null for a root) and its number of ``children``.
    """
    new_src = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("lowest")
    )
    new_dst = coalesce("grandparent", "parent")
    num_unconverged = count_if(col("lowest").isNotNull() & (col("edges") > 1))
    node_aggs = (
        F.min("parent").alias("lowest"),
        count("child").alias("children"),
        count("*").alias("edges"),
    )
    edges = _materialize_edges(input_edges, "a", "b")
    while True:
        endpoints = union_by_name(
            edges.rows.withColumnRenamed(name, "node") for name in ("child", "parent")
        )
        nodes = ScratchTable(
            endpoints.groupBy("node").agg(*node_aggs), unsettled=num_unconverged
        )
        if not nodes.metrics["unsettled"]:
            edges.discard()
            return nodes.rows
        lowest_parents = nodes.rows.select("node", "lowest")
        with_ancestors = edges.rows.join(
            lowest_parents.toDF("child", "lowest"), "child"
        ).join(lowest_parents.toDF("parent", "grandparent"), "parent", "left")
        previous_edges, edges = edges, _materialize_edges(
            with_ancestors, new_src, new_dst
        )
        previous_edges.discard()
        nodes.discard()


def pagerank(
    nodes: DataFrame, inflows: Inflows, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Add the weighted PageRank ``score`` of an undirected graph, within a relative tolerance.

    ``nodes`` has a ``node`` and its positive total edge ``weight``. The edges are given as a
    function, so that cliques need not be materialized: ``inflows`` maps ``(node, value)`` rows to
    ``(node, value)`` rows that add up, per node, to the weighted sum of its neighbours' values.

    With ``x = score / weight`` the linear system is symmetric and positive definite. The conjugate
    gradient method solves it in a fraction of the passes that power iteration needs, and the
    residual bounds the error of each individual score.
    """
    initial = ScratchTable(nodes, size=count("*"), weight=F.sum("weight"))
    if not initial.metrics["size"]:
        return initial.rows.withColumn("score", lit(0.0))
    # The initial guess is the undamped solution, in which scores are proportional to weights.
    weight = col("weight")
    initial_x = 1 / initial.metrics["weight"]
    residual = (1 - damping) * (1 / initial.metrics["size"] - weight * initial_x)
    state = initial.rows.withColumns(
        {"x": lit(initial_x), "residual": residual, "direction": residual / weight}
    )
    previous_step = None
    for _ in range(_MAX_PAGERANK_STEPS):
        step = _apply_matrix_to_direction(state, inflows, damping)
        if previous_step:
            previous_step.discard()
        error_bound = step.metrics["largest_residual"] / (1 - damping)
        if error_bound <= tolerance * (step.metrics["smallest_x"] - error_bound):
            scores = step.rows.select("node", (weight * col("x")).alias("score"))
            return initial.rows.join(scores, "node")
        previous_step = step
        state = _conjugate_gradient_step(step.rows, step.metrics)
    raise ArithmeticError(f"PageRank did not converge in {_MAX_PAGERANK_STEPS} steps")


def _apply_matrix_to_direction(
    state: DataFrame, inflows: Inflows, damping: float
) -> ScratchTable:
    """Add ``image``, the system matrix times the search direction, in one pass over the edges.

    All aggregates needed for the next step are collected as metrics during the same write.
    """
    flows = inflows(state.select("node", col("direction").alias("value")))
    state_aggs = (
        F.max(name).alias(name) for name in ("weight", "x", "residual", "direction")
    )
    return ScratchTable(
        union_by_name([state, flows])
        .groupBy("node")
        .agg(*state_aggs, (damping * F.sum("value")).alias("inflow"))
        .withColumn("image", expr("weight * direction - inflow")),
        largest_residual=expr("max(abs(residual) / weight)"),
        smallest_x=expr("min(x)"),
        curvature=expr("sum(direction * image)"),
        norm=expr("sum(residual * residual / weight)"),
        overlap=expr("sum(residual * image / weight)"),
        image_norm=expr("sum(image * image / weight)"),
    )


def _conjugate_gradient_step(
    state: DataFrame, metrics: Mapping[str, float]
) -> DataFrame:
    """Take the optimal step along the search direction and compute the next conjugate direction."""
    alpha = metrics["norm"] / metrics["curvature"]
    next_norm = (
        metrics["norm"]
        - 2 * alpha * metrics["overlap"]
        + alpha**2 * metrics["image_norm"]
    )
    residual = col("residual")
    direction = col("direction")
    return state.withColumns(
        {"x": col("x") + alpha * direction, "residual": residual - alpha * col("image")}
    ).withColumn(
        "direction", residual / col("weight") + next_norm / metrics["norm"] * direction
    )
