"""Approximate nearest neighbours by cosine over robust-pruned directed graphs, one per shard.

Every distinct vector is indexed in one shard. A shard's graph is built by
searching it for each new vector and keeping, of what the search met, diverse
neighbours only. A query walks every shard's graph with a beam.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatch.llm.common import saved
from hearthwatch.llm.vectors import matrix, unit, usable

# Vectors per shard on average, neighbours per vector, and beam widths while building and searching.
SHARD_VECTORS, DEGREE, BUILD_BEAM, SEARCH_BEAM = 4000, 32, 64, 96

# A neighbour is dropped when a kept one is this many times closer to it than the vector is.
RELAXED = 1.2

# Vectors inserted, and queries searched, at a time.
BATCH = 256


def beam_search(points: np.ndarray, graph: np.ndarray, entry: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for all queries at once: ids and inner products of the ``width`` best, best first.

    Each step expands every query's best vector not expanded yet, until all in
    its beam are. Unused places have the id -1.
    """
    n, count = len(points), len(queries)
    row = np.arange(count)[:, None]
    seen = np.zeros((count, n + 1), bool)
    seen[:, n] = True
    beam = np.full((count, width), n)
    score = np.full((count, width), -np.inf, np.float32)
    beam[:, : len(entry)] = entry
    score[:, : len(entry)] = queries @ points[entry].T
    seen[:, entry] = True
    done = beam == n
    while not done.all():
        best = np.where(done, -np.inf, score).argmax(axis=1)
        active = np.flatnonzero(~done.all(axis=1))
        done[active, best[active]] = True
        met = graph[beam[active, best[active]]]
        met = np.where(seen[active[:, None], met], n, met)
        seen[active[:, None], met] = True
        near = np.einsum("qrd,qd->qr", points[np.minimum(met, n - 1)], queries[active])
        near[met == n] = -np.inf
        ids = np.concatenate([beam[active], met], axis=1)
        scores = np.concatenate([score[active], near], axis=1)
        marks = np.concatenate([done[active], met == n], axis=1)
        top = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        at = np.arange(len(active))[:, None]
        beam[active], score[active], done[active] = ids[at, top], scores[at, top], marks[at, top]
    order = np.argsort(-score, axis=1, kind="stable")
    beam, score = beam[row, order], score[row, order]
    return np.where(beam == n, -1, beam), score


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each vector in ``own`` out of its candidates (n: none).

    Takes the nearest candidate, drops those that are much closer to it than to
    the vector, and goes on with the rest.
    """
    n = len(points)
    ordered = np.sort(candidates, axis=1)
    repeated = np.concatenate([np.zeros((len(own), 1), bool), ordered[:, 1:] == ordered[:, :-1]], axis=1)
    ordered = np.where(repeated | (ordered == own[:, None]), n, ordered)
    vectors = points[np.minimum(ordered, n - 1)]
    distance = 2 - 2 * np.einsum("qcd,qd->qc", vectors, points[own])
    left = np.where(ordered == n, np.inf, distance)
    chosen = np.full((len(own), DEGREE), n)
    row = np.arange(len(own))
    for k in range(DEGREE):
        nearest = left.argmin(axis=1)
        there = np.isfinite(left[row, nearest])
        if not there.any():
            break
        chosen[there, k] = ordered[there, nearest[there]]
        between = 2 - 2 * np.einsum("qcd,qd->qc", vectors, vectors[row, nearest])
        left[RELAXED**2 * between <= distance] = np.inf
        left[row, nearest] = np.inf
    return chosen


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists (padded with n) of unit vectors, and the vectors at which searches start."""
    n = len(points)
    random = np.random.default_rng(1)
    graph = np.full((n + 1, 2 * DEGREE), n)
    graph[:n, : DEGREE // 2] = random.integers(0, n, (n, DEGREE // 2))
    entry = np.unique(np.append((points @ points.mean(axis=0)).argmax(), random.integers(0, n, 7)))
    for chunk in np.split(random.permutation(n), range(BATCH, n, BATCH)):
        met, _ = beam_search(points, graph, entry, points[chunk], BUILD_BEAM)
        candidates = np.concatenate([np.where(met < 0, n, met), graph[chunk]], axis=1)
        chosen = robust_prune(points, chunk, candidates)
        graph[chunk] = n
        graph[chunk, :DEGREE] = chosen
        back: dict[int, list[int]] = {}
        for source, targets in zip(chunk.tolist(), chosen.tolist()):
            for target in targets:
                if target != n:
                    back.setdefault(target, []).append(source)
        full = []
        for target, sources in back.items():
            known = graph[target][graph[target] != n]
            merged = np.union1d(known, sources)
            if len(merged) <= 2 * DEGREE:
                graph[target, : len(merged)] = merged
            else:
                full.append((target, merged))
        if full:
            wide = np.full((len(full), max(len(m) for _, m in full)), n)
            for k, (_, merged) in enumerate(full):
                wide[k, : len(merged)] = merged
            targets = np.array([t for t, _ in full])
            graph[targets] = n
            for at in range(0, len(full), BATCH):
                graph[targets[at : at + BATCH], :DEGREE] = robust_prune(points, targets[at : at + BATCH], wide[at : at + BATCH])
    return graph, entry


def _index(shard: tuple, rows: pa.Table) -> pa.Table:
    vectors = matrix(rows.column("vector").combine_chunks())
    graph, entry = build_graph(unit(vectors).astype(np.float32))
    return pa.table(
        {
            "shard": pa.array([shard[0].as_py()], pa.int64()),
            "dims": pa.array([vectors.shape[1]], pa.int32()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "graph": pa.array([graph.astype(np.int32).tobytes()], pa.binary()),
            "entry": pa.array([entry.tolist()], pa.list_(pa.int64())),
            "ids": pa.array([rows.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
        }
    )


def build_index(rows: DataFrame, copies: int) -> DataFrame:
    """One row per shard with its distinct vectors, graph and the ``copies`` smallest ids of each vector.

    ``rows`` holds ``vec_id`` and a usable ``vector``. Equal vectors are one
    point of the graph, however many rows have them.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= copies)
    points = saved(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = points.count() // SHARD_VECTORS + 1
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)) + F.size("vector").cast("long") * shards
    schema = "shard long, dims int, vectors binary, graph binary, entry array<long>, ids array<array<long>>"
    indexed = points.withColumn("shard", shard).groupBy("shard").applyInArrow(_index, schema)
    return indexed.withColumn("shards", F.lit(shards))


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other rows of each query: ``query_id``, ``rank``, ``vec_id``, ``score`` (cosine).

    Queries (``vec_id``, ``vector``) are gathered in blocks, and each block
    visits each shard once. Ties go to the smaller vec_id.
    """
    queries = queries.withColumn("dims", F.size("vector"))
    blocks = queries.count() // BATCH + 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    asked = queries.groupBy("dims", block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                dims, vectors, graph, entry, ids, block = (batch.column(c)[at] for c in range(6))
                vectors = np.frombuffer(vectors.as_py()).reshape(-1, dims.as_py())
                graph = np.frombuffer(graph.as_py(), np.int32).reshape(len(vectors) + 1, -1)
                exact, wanted = unit(vectors), unit(matrix(block.values.field("vector")))
                query_ids = block.values.field("vec_id").to_pylist()
                found, _ = beam_search(exact.astype(np.float32), graph, np.array(entry.as_py()), wanted.astype(np.float32), SEARCH_BEAM)
                found, ids, out = found[:, : 2 * k + 2], ids.as_py(), []
                score = np.einsum("qrd,qd->qr", exact[found], wanted)
                for query, points, scores in zip(query_ids, found.tolist(), score.tolist()):
                    out += [(query, i, s) for p, s in zip(points, scores) if p >= 0 for i in ids[p] if i != query]
                columns = list(zip(*out)) or [()] * 3
                types = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"]
                )

    shards = F.expr("sequence(dims * shards, dims * shards + shards - 1)")
    counts = index.groupBy("dims").agg(F.first("shards").alias("shards"))
    asked = asked.join(F.broadcast(counts), "dims").select(F.explode(shards).alias("shard"), "queries")
    visits = index.join(asked, "shard").select("dims", "vectors", "graph", "entry", "ids", "queries")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        visits.mapInArrow(walk, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows for each row whose vec_id is divisible by ``every``.

    Takes ``vec_id`` and ``embedding``. Vectors that are null, zero or not
    finite throughout take no part, and only vectors of one length are compared.
    """
    rows = usable(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")), "vector")
    index = saved(build_index(rows, k + 1))
    return search(index, rows.where(F.col("vec_id") % every == 0), k)
