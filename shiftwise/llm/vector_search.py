"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

The vectors are dealt over shards of bounded size. Each shard gets layers of
links: every vector is in the lowest layer, one in `LAYER_RATIO` in the next,
and so on. A search walks from the thin top layer down, and keeps the nearest
vectors seen so far. Links are flat arrays of positions, so that many searches
advance at once with numpy. The results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.session import scratch_dir

LAYER_RATIO = 16
#: Links of a vector in the lowest layer; the upper ones have half.
LINKS = 32
#: Searches that advance together, and vectors inserted together.
TOGETHER, INSERTED = 256, 1024

INDEX = "vectors binary, links binary, sizes array<int>, width int, members array<array<long>>"


def squared_distances(vectors: np.ndarray, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """From each target to the vectors in its row of positions."""
    gap = vectors[rows]
    gap -= targets[:, None, :]
    return np.einsum("ijk,ijk->ij", gap, gap)


def walk(vectors: np.ndarray, links: np.ndarray, targets: np.ndarray, entries: np.ndarray, breadth: int,
         step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The `breadth` nearest vectors that a search of one layer finds for each target.

    Returns their positions (-1: none) and squared distances, nearest first.
    """
    parts = [walk_together(vectors, links, targets[i : i + TOGETHER], entries[i : i + TOGETHER], breadth, step)
             for i in range(0, max(1, len(targets)), TOGETHER)]
    return np.concatenate([found for found, _ in parts]), np.concatenate([dist for _, dist in parts])


def walk_together(vectors: np.ndarray, links: np.ndarray, targets: np.ndarray, entries: np.ndarray, breadth: int,
                  step: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for a few targets, each of which goes on from its `step` nearest open vectors at a time."""
    n, every = len(targets), np.arange(len(targets))
    met = np.full((n, len(links)), -1, np.int16)
    found = np.full((n, breadth), -1, np.int32)
    dist = np.full((n, breadth), np.inf, np.float32)
    waiting = np.zeros((n, breadth), bool)
    new = entries
    while len(every):
        # Of positions that occur more than once in a row, the last one written counts.
        rows, column = every[:, None], np.arange(new.shape[1], dtype=np.int16)[None, :]
        fresh = (new >= 0) & (met[rows, new] < 0)
        at, _ = np.nonzero(fresh)
        met[every[at], new[fresh]] = np.broadcast_to(column, new.shape)[fresh]
        fresh &= met[rows, new] == column
        far = np.where(fresh, squared_distances(vectors, new, targets[every]), np.float32(np.inf))
        all_dist = np.concatenate([dist[every], far], 1)
        best = np.argsort(all_dist, axis=1, kind="stable")[:, :breadth]
        dist[every] = np.take_along_axis(all_dist, best, 1)
        found[every] = np.take_along_axis(np.concatenate([found[every], np.where(fresh, new, -1)], 1), best, 1)
        waiting[every] = np.take_along_axis(np.concatenate([waiting[every], fresh], 1), best, 1)
        every = every[waiting[every].any(1)]
        turn = np.argsort(~waiting[every], axis=1, kind="stable")[:, :step]
        picked = np.where(np.take_along_axis(waiting[every], turn, 1), np.take_along_axis(found[every], turn, 1), -1)
        waiting[every[:, None], turn] = False
        new = np.where(picked[:, :, None] >= 0, links[picked], -1).reshape(len(every), turn.shape[1] * links.shape[1])
    return found, dist


def spread(vectors: np.ndarray, near: np.ndarray, dist: np.ndarray, most: int) -> np.ndarray:
    """Choose links among candidates (nearest first): those nearer to the vector than to any link chosen before."""
    parts = []
    for i in range(0, len(near), TOGETHER):
        ids, far = near[i : i + TOGETHER], dist[i : i + TOGETHER]
        x = vectors[ids]
        norm = np.einsum("ijk,ijk->ij", x, x)
        apart = norm[:, :, None] + norm[:, None, :] - 2 * (x @ x.transpose(0, 2, 1))
        gap = np.full(ids.shape, np.inf, np.float32)
        chosen = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            chosen[:, j] = (gap[:, j] > far[:, j]) & (ids[:, j] >= 0)
            np.minimum(gap, apart[:, j], out=gap, where=chosen[:, j, None])
        # The links left free go to the nearest of the others.
        order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
        parts.append(np.take_along_axis(ids, order, 1))
    out = np.concatenate(parts)
    return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)


def insert(vectors: np.ndarray, links: np.ndarray, start: int, end: int, entries: np.ndarray, breadth: int) -> None:
    """Link the vectors from `start` to `end` with those before them and with each other."""
    own = vectors[start:end]
    norm = np.einsum("ij,ij->i", own, own)
    among = np.maximum(norm[:, None] + norm[None, :] - 2 * (own @ own.T), 0)
    np.fill_diagonal(among, np.inf)
    near = np.argsort(among, axis=1)[:, : min(breadth, end - start - 1)]
    ids, dist = near.astype(np.int32) + start, np.take_along_axis(among, near, 1)
    if start:
        old, far = walk(vectors[:start], links[:start], own, entries, breadth)
        ids, dist = np.concatenate([old, ids], 1), np.concatenate([far, dist], 1)
        order = np.argsort(dist, axis=1, kind="stable")[:, :breadth]
        ids, dist = np.take_along_axis(ids, order, 1), np.take_along_axis(dist, order, 1)
    most = links.shape[1]
    links[start:end] = spread(vectors, ids, dist, most)
    # Link back, and choose anew where a vector has more candidates than links.
    source, target = np.repeat(np.arange(start, end, dtype=np.int32), most), links[start:end].ravel()
    source, target = source[target >= 0], target[target >= 0]
    gap = vectors[source] - vectors[target]
    far = np.einsum("ij,ij->i", gap, gap)
    order = np.lexsort((far, target))
    source, target = source[order], target[order]
    changed, first, counts = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(first, counts)
    extra = np.full((len(changed), most), -1, np.int32)
    kept = rank < most
    extra[np.repeat(np.arange(len(changed)), counts)[kept], rank[kept]] = source[kept]
    for i in range(0, len(changed), TOGETHER):
        at = changed[i : i + TOGETHER]
        ids = np.concatenate([links[at], extra[i : i + TOGETHER]], 1)
        ids.sort(1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        far = np.where(ids >= 0, squared_distances(vectors, ids, vectors[at]), np.float32(np.inf))
        order = np.argsort(far, axis=1, kind="stable")
        links[at] = spread(vectors, np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1), most)


def descend(vectors: np.ndarray, layers: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Where a search of the next layer starts: the nearest vectors of the layers above (top layer first)."""
    entries = np.zeros((len(targets), 1), np.int32)
    for links in layers:
        entries, _ = walk(vectors[: len(links)], links, targets, entries, 8)
    return entries


def build_layers(vectors: np.ndarray, breadth: int) -> list[np.ndarray]:
    """The links of each layer, top layer first; a layer holds the first vectors of the next."""
    sizes = [len(vectors)]
    while sizes[-1] > LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS if size == len(vectors) else LINKS // 2), -1, np.int32)
        for start in range(0, size, INSERTED):
            end = min(start + INSERTED, size)
            insert(vectors, links, start, end, descend(vectors, layers, vectors[start:end]), breadth)
        layers.append(links)
    return layers


def index_shard(breadth: int):
    """A function that turns a shard's rows of `vector` and `members` into one row with its graph."""

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.take(pa.array(np.random.default_rng(0).permutation(len(shard)))) if len(shard) else shard
        column = shard["vector"].combine_chunks()
        vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(shard), -1)
        layers = build_layers(vectors, breadth)
        return pa.table({
            "vectors": [column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).tobytes()],
            "links": [b"".join(x.tobytes() for x in layers)],
            "sizes": pa.array([[len(x) for x in layers]], pa.list_(pa.int32())),
            "width": pa.array([vectors.shape[1]], pa.int32()),
            "members": pa.array([shard["members"].to_pylist()], pa.list_(pa.list_(pa.int64())))})

    return run


def nearest_first(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple:
    """The `k` nearest of each query, ties by id."""
    order = np.lexsort((vec, score, query))
    query, vec, score = query[order], vec[order], score[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], vec[kept], score[kept]


def search_shards(k: int, breadth: int):
    """A function that searches each row's graph for its `queries` and merges what it finds in all its rows."""

    def search(row: dict, queries: pa.StructArray) -> tuple:
        width, sizes = row["width"], row["sizes"]
        exact = np.frombuffer(row["vectors"], np.float64).reshape(-1, width)
        vectors, flat = exact.astype(np.float32), np.frombuffer(row["links"], np.int32)
        layers, at = [], 0
        for size in sizes:
            per = LINKS if size == sizes[-1] else LINKS // 2
            layers.append(flat[at : at + size * per].reshape(size, per))
            at += size * per
        values = queries.field("vector")
        alike = np.flatnonzero(np.diff(values.offsets.to_numpy()) == width)
        ids = queries.field("id").to_numpy(zero_copy_only=False)[alike]
        wanted = values.take(pa.array(alike)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        wanted = wanted.reshape(-1, width)
        # Equal vectors are one node: give each of its ids a row.
        counts = np.array([len(m) for m in row["members"]], np.int64)
        starts, members = np.cumsum(counts) - counts, np.concatenate(row["members"]).astype(np.int64)

        def score_some(ids: np.ndarray, wanted: np.ndarray) -> tuple:
            found, _ = walk(vectors, layers[-1], wanted.astype(np.float32),
                            descend(vectors, layers[:-1], wanted.astype(np.float32)), breadth)
            who, _ = np.nonzero(found >= 0)
            nodes = found[found >= 0]
            score = np.sqrt(((exact[nodes] - wanted[who]) ** 2).sum(1))
            times = counts[nodes]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            vec = members[np.repeat(starts[nodes], times) + nth]
            query, score = np.repeat(ids[who], times), np.repeat(score, times)
            other = query != vec
            return nearest_first(query[other], vec[other], score[other], k)

        # A few queries at a time, since each has `breadth` whole vectors to compare with.
        parts = [score_some(ids[i : i + TOGETHER], wanted[i : i + TOGETHER]) for i in range(0, max(1, len(ids)), TOGETHER)]
        return tuple(np.concatenate(x) for x in zip(*parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float64)
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in ("vectors", "links", "sizes", "width", "members")}
                found = search(row, batch["queries"][i].values)
                best = nearest_first(*(np.concatenate(x) for x in zip(best, found)), k)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])

    return run


def usable(vector: str):
    """Whether a vector has a direction: some component isn't 0, and all are finite numbers."""
    return F.expr(f"""{vector} is not null and exists({vector}, x -> x <> 0)
        and not exists({vector}, x -> x is null or isnan(x) or abs(x) = double('infinity'))""")


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, breadth: int = 128, shard_rows: int = 16384,
                 block_rows: int = 16384) -> DataFrame:
    """The `k` nearest `vectors` of each of the `queries`, by Euclidean distance.

    Both tables have `id` (long) and `vector` (an array of numbers). Returns
    `query_id`, `rank` (from 1), `vec_id` and `score`, the exact distance of
    the vectors found; ties go to the smaller id. A vector is no neighbour of
    the query with its own id. Fewer than `k` rows mean that no more vectors
    exist. A larger `breadth` finds more of the true neighbours and takes
    longer.

    Null ids and vectors that are null, zero, or hold null or non-finite
    components take no part. Vectors of different lengths are never compared.
    Equal vectors share one place in the graph, which remembers the `k` + 1
    smallest of their ids: no query can have more of them as neighbours.
    Other columns are ignored. An empty table gives no rows.

    A shard has about `shard_rows` different vectors. Queries are taken in
    blocks of about `block_rows`; each block visits all shards.
    """
    spark, folder = vectors.sparkSession, scratch_dir(vectors.sparkSession, "vectors")
    clean = [x.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
             .where(F.col("id").isNotNull() & usable("vector")) for x in (vectors, queries)]
    same = Window.partitionBy("vector").orderBy("id")
    (clean[0].withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
     .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("members")).write.parquet(f"{folder}/different"))
    different = spark.read.parquet(f"{folder}/different")
    shards = -(-different.count() // shard_rows)
    deal = F.pmod(F.xxhash64("vector"), F.lit(max(1, shards)))
    (different.groupBy(F.size("vector").alias("width"), deal.alias("shard"))
     .applyInArrow(index_shard(breadth // 2), INDEX).write.parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")

    blocks = max(1, -(-clean[1].count() // block_rows))
    for block in range(blocks):
        packed = (clean[1].where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
                  .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
        (index.crossJoin(F.broadcast(packed)).mapInArrow(search_shards(k, breadth), "query_id long, vec_id long, score double")
         .write.mode("append").parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    by_score = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
