"""Graph search and near-duplicate vectors against brute force over made-up embeddings."""

import numpy as np

from hearthwatch.llm import whitening
from hearthwatch.llm.binary_codes import near_duplicate_vectors
from hearthwatch.llm.graph_index import nearest_neighbours
from hearthwatch.llm.hard_negatives import hard_negatives, hilbert_keys
from hearthwatch.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


def made_up(seed, n=1200, dims=32):
    """Clusters of near copies, exact copies, and vectors that cannot be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 6, dims))
    vectors = np.repeat(centres, 6, axis=0) + rng.normal(size=(n, dims)) * rng.choice([0, 0.05, 0.15, 0.6], size=(n, 1))
    rows = [(i, v.tolist(), i // 6 % 3) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * dims, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] * dims, []]
    return rows, rows + [(n + 50 * i, v, 0) for i, v in enumerate(odd)] + [(n + 1, vectors[0].tolist(), None)]


def cosines(rows):
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_nearest_neighbours_reach_high_recall(spark):
    usable, rows = made_up(1)
    usable = usable + rows[-1:]
    near, ids = cosines(usable), [r[0] for r in usable]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).orderBy("query_id", "rank").collect()
    queries = [i for i in range(len(ids)) if ids[i] % 50 == 0]
    assert [(r.query_id, r["rank"]) for r in got] == [(ids[q], k) for q in queries for k in range(1, 6)]
    assert all(abs(r.score - near[ids.index(r.query_id), ids.index(r.vec_id)]) < 1e-12 for r in got)
    found = {(r.query_id, r.vec_id) for r in got}
    hits = 0
    for q in queries:
        order = sorted((i for i in range(len(ids)) if i != q), key=lambda i: (-near[q, i], ids[i]))[:5]
        hits += sum((ids[q], ids[i]) in found for i in order)
    assert hits >= 0.9 * 5 * len(queries)


def test_near_duplicate_vectors_match_a_comparison_of_all_pairs(spark):
    usable, rows = made_up(2)
    near = cosines(usable) >= 0.98
    group, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    for a, b in np.argwhere(np.triu(near, 1)).tolist():
        if usable[a][2] == usable[b][2]:
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (links[i], group[i], group[i] == i) for i in group
    }


def test_tables_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty).count() == 0
    assert near_duplicate_vectors(empty).count() == 0
    assert whitened_embeddings(empty).count() == 0
    assert hard_negatives(empty).count() == 0


def whole(rows):
    return np.floor(256 * np.array([r[1] for r in rows])).astype(int)


def test_whitening_matches_a_full_decomposition(spark):
    usable, rows = made_up(3)
    n, dims = len(usable), len(usable[0][1])
    usable += [(n + 1, usable[0][1], None), (n + 50, [0.0] * dims, 0)]
    x = whole(usable)
    distinct = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - distinct.mean(axis=0)) @ vectors / np.sqrt(values)
    deviation = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    found = {}
    # A column of the input that shares a name with the result must not get in the way.
    for r in whitened_embeddings(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS component")).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    assert set(found) == {r[0] for r in usable}
    got = np.array([[found[r[0]][k].whitened for k in (1, 2, 3, 4)] for r in usable])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert [found[r[0]][1].deviation for r in usable] == deviation.tolist()
    one = found[usable[0][0]]
    assert one[1].n == len(distinct) and one[1].identity_error < 1e-8
    assert np.allclose([one[k].explained for k in (1, 2, 3, 4)], values / np.trace(np.cov(distinct.T, bias=True)))


def test_whitening_passes_need_no_more_tasks_than_cores(spark, monkeypatch):
    seen = []

    class Watched(whitening.Covariance):
        def times(self, block):
            seen.append(self.rows.rdd.getNumPartitions())
            return super().times(block)

    monkeypatch.setattr(whitening, "Covariance", Watched)
    many = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in many}
    try:
        for k, v in many.items():
            spark.conf.set(k, v)
        whitened_embeddings(spark.createDataFrame([(i, [float(i), float(i * i % 7)], 0) for i in range(200)], SCHEMA))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert seen and max(seen) <= spark.sparkContext.defaultParallelism


def test_whitening_of_equal_huge_and_flat_vectors(spark):
    def run(vectors):
        return whitened_embeddings(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)).collect()

    assert run([[1.0, 2.0]] * 3) == []
    assert [(r.component, round(abs(r.whitened), 9)) for r in run([[0.0, 1.0], [2.0, 1.0], [2.0, 1.0]])] == [(1, 1.0)] * 3
    assert {r.deviation for r in run([[0.0], [1e12]])} == {None}


def test_hilbert_keys_lead_through_every_cell_by_single_steps():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    path = cells[sorted(range(512), key=hilbert_keys(cells, 3).__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def brute_negatives(rows):
    x, ids, labels = whole(rows), np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    found = set()
    for i in np.flatnonzero(ids % 100 == 0):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        other = order[labels[order] != labels[i]]
        for j in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            hard = [k for k in other if 30 * score[j] <= 100 * score[k] <= 90 * score[j]][:10]
            found |= {(ids[i], ids[j], n, ids[k], score[j], score[k]) for n, k in enumerate(hard, 1)}
    return found


def test_hard_negatives_match_a_search_of_all_rows(spark, monkeypatch):
    # Small blocks, so that bounds rule some out.
    monkeypatch.setattr("hearthwatch.llm.hard_negatives.CANDIDATES", 16)
    usable, rows = made_up(4)
    same = [(5000 + i, usable[0][1], i % 3) for i in range(300)]
    got = hard_negatives(spark.createDataFrame(rows + same + same[:9] + [(None, usable[0][1], 1)], SCHEMA)).collect()
    zero = [(len(usable) + 50, [0.0] * 32, 0)]
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_negatives(usable + zero + same)
