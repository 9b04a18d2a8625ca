"""Graph search against exact search."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa

from shiftwise.llm.vector_search import find_nearest, index_shard, search_shards

SCHEMA = "id long, vector array<float>, score string"


def exact(rows, queries, k):
    out = {}
    for q in queries:
        near = sorted((math.dist(q[1], v), i) for i, v, _ in rows if i != q[0] and len(v) == len(q[1]))
        out[q[0]] = near[:k]
    return out


def test_finds_nearly_all_true_neighbours_over_several_shards(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 24))
    points = (centres[rng.integers(0, 20, 4000)] + 0.5 * rng.normal(size=(4000, 24))).astype(np.float32)
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = find_nearest(table, table.where("id % 50 = 0"), k=10, shard_rows=1500, block_rows=40).collect()
    true, right = exact(rows, rows[::50], 10), 0
    by_query = {q: sorted((r.rank, r.score, r.vec_id) for r in found if r.query_id == q) for q in true}
    for q, near in by_query.items():
        assert [r for r, _, _ in near] == list(range(1, 11))
        assert [x[1:] for x in near] == sorted(x[1:] for x in near)
        for _, score, i in near:
            assert math.isclose(score, math.dist(rows[q][1], rows[i][1]), rel_tol=1e-12)
        right += len({i for _, _, i in near} & {i for _, i in true[q]})
    assert right >= 0.95 * 10 * len(true)


def test_equal_vectors_unusable_ones_and_few_rows(spark):
    same = [(i, [1.0, 2.0], "") for i in range(40, 10, -1)]
    odd = [(1, None, ""), (2, [0.0, -0.0], ""), (3, [1.0, None], ""), (4, [float("nan"), 1.0], ""),
           (5, [float("inf"), 1.0], ""), (None, [1.0, 2.0], ""), (6, [], "")]
    others = [(100, [3.0, 2.0], ""), (101, [1.0, 2.0, 3.0], ""), (102, [1.0, 2.0, 5.0], "")]
    table = spark.createDataFrame(same + odd + others, SCHEMA)
    got = {}
    for r in find_nearest(table, table, k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got[11] == [(12, 0.0), (13, 0.0), (14, 0.0)] and got[30] == [(11, 0.0), (12, 0.0), (13, 0.0)]
    assert got[100] == [(11, 2.0), (12, 2.0), (13, 2.0)]
    assert got[101] == [(102, 2.0)] and got.keys() == {*range(11, 41), 100, 101, 102}
    assert find_nearest(table.limit(0), table).collect() == [] == find_nearest(table, table.limit(0)).collect()


def test_memory_does_not_grow_with_the_queries():
    vectors = np.random.default_rng(5).normal(size=(300, 64))
    rows = pa.table({"vector": pa.array(vectors.tolist()), "members": [[i] for i in range(300)]})
    index = index_shard(64)(rows)

    def peak(n):
        queries = [[{"id": 1000 + i, "vector": vectors[i % 300].tolist()} for i in range(n)]]
        [batch] = index.append_column("queries", pa.array(queries)).to_batches()
        tracemalloc.start()
        [found] = search_shards(10, 128)(iter([batch]))
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(found) == 10 * n
        return size

    assert peak(2048) < 2 * peak(256)
