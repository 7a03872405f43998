import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfsight.llm import queries, search
from shelfsight.llm.kdtree import NO_SCORE, KDTree, Search
from tests.llm.corpora import row_multiset
from tests.support import read_rows

COLUMNS = ("query_id", "rank", "vec_id", "score")


def embeddings(rows: list[tuple]) -> pa.Table:
    ids, vectors = ([row[i] for row in rows] for i in range(2))
    conflicting_columns = dict.fromkeys(
        ("vector", "shard", "score", "rank"), pa.repeat("x", len(rows))
    )
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return pa.table(columns | conflicting_columns)


def brute_force_top_k(table: pa.Table, query_stride: int, k: int) -> Counter:
    rows = {
        (row["vec_id"], tuple(math.floor(256 * x) for x in row["embedding"]))
        for row in table.to_pylist()
        if None not in row.values()
        and all(x is not None and abs(x) < 1e7 for x in row["embedding"])
    }
    expected = Counter()
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in rows
            if i != query_id
        )
        expected.update(
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )
    return expected


def test_query_matches_brute_force_on_sample_and_edge_cases(
    spark, folders, corpus_folder
):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(folders["tiny"], "embeddings")
    ]
    rows += [
        (1000, None),
        (1050, [1.0, None]),
        (1100, [math.nan]),
        (1150, [-math.inf]),
        (None, [9.0]),
        (1200, []),
    ]
    rows += [
        (1250, [0.0] * 64),
        (-50, [-0.001, 0.3]),
        (1300, [3e38]),
        (1350, [5e6 + 0.5, 0.01]),
        (1351, [5e6, 0.02]),
    ]
    table = embeddings(rows + rows[:3] + [(50, [1.0] * 70)])
    result = queries.nearest_vectors(spark, corpus_folder([], embeddings=table))
    assert row_multiset(result, *COLUMNS) == brute_force_top_k(table, 50, 5)


@pytest.mark.parametrize("size", [0, 3, 1500])
def test_top_k_across_shards_and_blocks_with_ties(spark, size):
    table = embeddings(
        list(enumerate(np.random.default_rng(1).integers(-2, 3, (size, 3)).tolist()))
    )
    vectors = search.quantize(spark.createDataFrame(table))
    result = search.find_top_inner_products(
        vectors.where("vec_id % 7 = 0"), vectors, 4, shard_rows=400, block_rows=60
    )
    assert row_multiset(result, *COLUMNS) == brute_force_top_k(table, 7, 4)


def test_bounding_boxes_and_score_lower_bounds_prune_kdtree_search():
    ids = np.arange(50_000)
    vectors = np.random.default_rng(1).integers(-1000, 1000, (50_000, 3))
    tree = KDTree(ids, vectors)
    unbounded = Search(ids[:200], vectors[:200], np.full(200, NO_SCORE), 5).run(tree)
    bounded = Search(ids[:200], vectors[:200], unbounded.scores[:, -1], 5).run(tree)
    assert (bounded.ids == unbounded.ids).all()
    assert bounded.scored < unbounded.scored < 0.03 * 200 * len(ids)
