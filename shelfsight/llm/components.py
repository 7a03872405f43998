"""Connected components for clustering duplicates, implemented with DataFrame operations only.

An edge table has two node columns. A root table maps each ``node`` to the smallest node in its component, its ``root``,
and omits the roots themselves. Neighbors are never collected into a list, so components can be arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.joins import skew_join
from shelfsight.sources.shared import Materializer


def with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of the node in ``column``, defaulting to the node itself if it is not in ``roots``."""
    joined = skew_join(df, roots.toDF(column, "root"), column, "left")
    return joined.withColumn("root", F.coalesce("root", column))


def _compress_paths(parents: DataFrame, materializer: Materializer) -> DataFrame:
    """Map every node of a forest to its root by pointer jumping. Each iteration halves all path lengths."""
    while True:
        grandparents = materializer(
            with_root(parents.toDF("node", "parent"), "parent", parents)
        )
        parents = grandparents.select("node", "root")
        if grandparents.where("root != parent").isEmpty():
            return parents


def find_connected_components(
    edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the root table of the connected components of ``edges``, which must not contain self-loops.

    Each node takes its minimum smaller neighbor as parent, the trees are contracted, and the edges between them are
    processed recursively. The number of connected trees at least halves every two levels, so even long chains need few.
    """
    parents = edges.groupBy(F.greatest(*edges.columns).alias("node")).agg(
        F.min(F.least(*edges.columns)).alias("root")
    )
    return merge_components(
        _compress_paths(materializer(parents), materializer), edges, materializer
    )


def merge_components(
    roots: DataFrame, edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the updated ``roots`` after merging the components connected by additional ``edges``."""
    for _ in edges.columns:
        edges = with_root(edges.toDF("end", "other"), "end", roots).select(
            "other", "root"
        )
    cross_edges = materializer(edges.where("other != root").distinct())
    if cross_edges.isEmpty():
        return roots
    merged = find_connected_components(cross_edges, materializer)
    return materializer(
        with_root(roots.toDF("node", "parent"), "parent", merged)
        .select("node", "root")
        .union(merged)
    )
