"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one shard for one block, so its
memory use is independent of the input sizes. Every query first searches a single shard. The k-th best score from that
shard is then used as a lower bound in all other shards, which prunes the trees from the start and keeps weaker matches
out of the final shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.kdtree import NO_SCORE, KDTree, Search
from shelfsight.operators.ranking import top_n_per_group
from shelfsight.sources.shared import materialize_as_parquet

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384
# The inner product of two vectors with squared norms below this limit cannot overflow 64 bits.
MAX_SQUARED_LENGTH = 9.2e18
MATCH_SCHEMA = "query_id bigint, variant bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` using floor(scale * x), and return it with its ``vec_id``.

    Rows are dropped if the ID or embedding is null, a component is null or not finite, or the norm is so large that a
    score could overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_length = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    valid_embeddings = embeddings.where(
        F.isnotnull("vec_id") & (squared_length < MAX_SQUARED_LENGTH)
    )
    vector = F.transform(scaled, lambda component: F.floor(component))
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_shards(
    vectors: DataFrame, queries: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Return the top ``k`` matches for each query within each ``shard`` it is assigned to."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return pa.table(
                dict.fromkeys(
                    ["query_id", "variant", "vec_id", "score"], np.empty(0, np.int64)
                )
            )
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (shard, block)
            ),
        )
        tree = KDTree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width))
        lower_bounds = block["floor"].fill_null(NO_SCORE).to_numpy()
        top_k = Search(
            block["query_id"].to_numpy(),
            _to_matrix(block["vector"], width),
            lower_bounds,
            k,
        ).run(tree)
        is_match = top_k.scores > NO_SCORE
        query_keys = block.select(["query_id", "variant"]).take(np.nonzero(is_match)[0])
        return query_keys.append_column("vec_id", [top_k.ids[is_match]]).append_column(
            "score", [top_k.scores[is_match]]
        )

    replicated_shards = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    query_blocks = queries.withColumn(
        "block", _hash_bucket(n_blocks, "variant", "query_id")
    )
    return (
        replicated_shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(search_shard, MATCH_SCHEMA)
    )


def _hash_bucket(n_buckets: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def _compute_num_buckets(n_rows: int, rows_per_bucket: int) -> int:
    return max(1, -(-n_rows // rows_per_bucket))


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both inputs must come from ``quantize``, which also drops nulls. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties are broken by the smaller ID, and rows with the query's own ID are excluded. Shorter
    vectors are zero-padded. Identical rows are deduplicated, while different vectors with the same ID are treated as
    separate queries and separate matches. Other columns are ignored, and empty input returns no rows.
    """
    vectors = materialize_as_parquet(vectors.select("vec_id", "vector").distinct())
    vector_hash = F.xxhash64("vector").alias("variant")
    queries = materialize_as_parquet(
        queries.select(
            F.col("vec_id").alias("query_id"), vector_hash, "vector"
        ).distinct()
    )
    n_shards = _compute_num_buckets(vectors.count(), shard_rows)
    n_queries = queries.count()
    sharded_vectors = vectors.withColumn(
        "shard", _hash_bucket(n_shards, "vec_id", "vector")
    )
    initial_shard = _hash_bucket(n_shards, "query_id", "variant")

    first_pass_queries = queries.withColumns(
        {"shard": initial_shard, "floor": F.lit(None).cast("long")}
    )
    matches = materialize_as_parquet(
        _search_shards(
            sharded_vectors,
            first_pass_queries,
            _compute_num_buckets(n_queries, n_shards * block_rows),
            k,
        )
    )
    lower_bounds = matches.groupBy("query_id", "variant").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    remaining_shards = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(n_shards - 1)), initial_shard)
    )
    second_pass_queries = queries.join(
        lower_bounds, ["query_id", "variant"], "left"
    ).withColumn("shard", remaining_shards)
    matches = matches.union(
        _search_shards(
            sharded_vectors,
            second_pass_queries,
            _compute_num_buckets(n_queries, block_rows),
            k,
        )
    )

    keyed_matches = matches.withColumn("query", F.struct("query_id", "variant"))
    top_matches = top_n_per_group(
        keyed_matches, "query", [F.desc("score"), "vec_id"], k
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")
