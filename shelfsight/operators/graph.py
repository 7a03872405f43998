"""Connected components and shortest path lengths over edge tables with the columns ``source`` and ``target``.

Both iterate until convergence, with no limit on path length, and materialize every iteration in the shared folder.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.joins import skew_join
from shelfsight.session import run_concurrently
from shelfsight.sources.shared import materialize_as_parquet

# The jump table may grow to this multiple of the edge count before the stride stops doubling.
MAX_JUMP_GROWTH = 4


def _replace_with_representative(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace the node in ``column`` with its representative, if it has one."""
    lookup = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    return (
        skew_join(df, lookup, column, "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_leader")
    )


def _find_root(parents: dict, node: tuple) -> tuple:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parent
    return node


def _union_find_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each Arrow batch of edges, mapping every node to the connected node with the lowest hash."""
    for batch in batches:
        parents = {}
        source_hashes, sources, target_hashes, targets = (
            column.to_pylist() for column in batch.columns
        )
        for edge in zip(zip(source_hashes, sources), zip(target_hashes, targets)):
            low, high = sorted(_find_root(parents, endpoint) for endpoint in edge)
            parents[high] = low
        hash_type, node_type = batch.schema.types[:2]
        assignments = [(node[1], *_find_root(parents, node)) for node in parents]
        yield pa.RecordBatch.from_struct_array(
            pa.array(
                assignments,
                pa.struct({"node": node_type, "draw": hash_type, "leader": node_type}),
            )
        )


def _choose_representatives(edges: DataFrame, salt: int) -> DataFrame:
    """Assign each node a representative: the node with the lowest salted hash connected to it within any batch."""
    node_type = dict(edges.dtypes)["source"]
    hashed_edges = edges.select(
        F.xxhash64("source", F.lit(salt)),
        "source",
        F.xxhash64("target", F.lit(salt)),
        "target",
    )
    candidates = hashed_edges.mapInArrow(
        _union_find_per_batch, f"node {node_type}, draw bigint, leader {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("draw", "leader"))["leader"].alias("leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the smallest node in it) and the component's ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Nodes with the same representative merge, so
    the graph shrinks geometrically and even a long chain takes a logarithmic number of iterations. Edges in the
    same batch are merged locally, which resolves small components in one iteration.
    """
    not_self_loop = F.col("source") != F.col("target")
    edges = materialize_as_parquet(
        edges.select("source", "target").where(not_self_loop)
    )
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = materialize_as_parquet(
            _choose_representatives(edges, salt=len(mappings))
        )
        mappings.append(representatives)
        contracted = _replace_with_representative(
            _replace_with_representative(edges, "source", representatives),
            "target",
            representatives,
        ).where(not_self_loop)
        endpoints = F.greatest("source", "target").alias("source"), F.least(
            "source", "target"
        ).alias("target")
        edges = materialize_as_parquet(contracted.select(*endpoints).distinct())
    members = mappings.pop()
    while mappings:
        members = materialize_as_parquet(
            _replace_with_representative(mappings.pop(), "leader", members)
        )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(members, components, "leader").select("node", "component", "size")


def _estimate_self_join_rows(jumps: DataFrame) -> float:
    """Compute the row count of the jump table's self-join from node degrees, without running the join."""
    endpoints = jumps.select(
        F.posexplode(F.array("source", "target")).alias("arriving", "node")
    )
    degree_product = F.sum("arriving").cast("double") * F.sum(1 - F.col("arriving"))
    return (
        endpoints.groupBy("node")
        .agg(degree_product.alias("paths"))
        .agg(F.sum("paths"))
        .first()[0]
        or 0
    )


def _apply_jumps(df: DataFrame, column: str, jumps: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with the target of each of its outgoing jumps, one row per jump."""
    outgoing = jumps.select(
        F.col("source").alias(column), F.col("target").alias("_landing")
    )
    return (
        skew_join(outgoing, df, column)
        .withColumn(column, F.col("_landing"))
        .drop("_landing")
    )


def _expand_bfs_levels(
    reached: DataFrame, jumps: DataFrame, levels: int, stride: int
) -> DataFrame:
    """Extend the first ``levels`` levels of the breadth-first search by ``stride`` more."""
    frontier = reached.where(F.col("depth") >= levels - stride)
    next_frontier = _apply_jumps(frontier, "node", jumps).withColumn(
        "depth", F.col("depth") + stride
    )
    return materialize_as_parquet(
        reached.unionByName(next_frontier)
        .groupBy("node")
        .agg(F.min("depth").alias("depth"))
    )


def _try_double_jumps(jumps: DataFrame, budget: int) -> DataFrame | None:
    """Return jumps of twice the length, or None if ``budget`` is 0 or the self-join would exceed that many rows."""
    if budget and _estimate_self_join_rows(jumps) <= budget:
        return materialize_as_parquet(_apply_jumps(jumps, "target", jumps).distinct())
    return None


def shortest_path_lengths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` over directed edges, with its shortest distance as ``depth``.

    Runs a breadth-first search that advances ``stride`` levels per iteration, using a jump table of node pairs that
    are exactly ``stride`` edges apart. On chains that table does not grow, so the stride doubles every iteration.
    Where high fan-out would make it too large, the stride stays fixed and the search takes more iterations.
    """
    jumps = materialize_as_parquet(edges.select("source", "target").distinct())
    budget = MAX_JUMP_GROWTH * jumps.count()
    reached = start_nodes.select("node", F.lit(0).alias("depth"))
    stride = levels = 1
    while True:
        steps = [
            partial(_expand_bfs_levels, reached, jumps, levels, stride),
            partial(_try_double_jumps, jumps, budget),
        ]
        reached, doubled_jumps = run_concurrently(start_nodes.sparkSession, steps)
        levels += stride
        if reached.where(F.col("depth") == levels - 1).isEmpty():
            return reached
        if doubled_jumps is None:
            budget = 0
        else:
            jumps, stride = doubled_jumps, 2 * stride
