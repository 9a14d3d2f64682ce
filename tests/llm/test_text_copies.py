"""Passage removal and near-duplicate groups against brute force over made-up texts."""

import hashlib
import random
import re

import corpus_pipeline
import numpy as np

from hearthwatch.llm import minhash
from hearthwatch.llm.minhash import near_duplicates
from hearthwatch.llm.repeats import RUN_UNIT, open_runs_of, repeat_digests, shortened_texts, without_repeats

DOCS = "doc_id long, text string"


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def expected_cuts(rows):
    """Removed flags per byte, by looking up every 100-byte string in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        octets = (text or "").encode()
        removed = bytearray(len(octets))
        for start in range(len(octets) - 99):
            string = octets[start : start + 100]
            if string in seen:
                removed[start : start + 100] = b"\1" * 100
            seen.add(string)
        out[doc_id] = (octets, removed)
    return out


def passages(rng):
    passage, accents = words(rng, 40), "é" * 120
    return [
        (1, f"{words(rng, 30)} {passage} {words(rng, 10)}"),
        (2, f"{words(rng, 5)} {passage} {words(rng, 10)} {passage}"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "x" * 99),
        (7, "x" * 350),
        (8, f"a {accents}"),
        (9, f"bc {accents} end"),
        (10, passage[:100]),
        (11, passage[:99]),
        (12, words(rng, 3000) + passage),
    ]


def test_repeated_passages_match_a_search_of_every_string(spark):
    rows = passages(random.Random(1))
    got = {r.doc_id: r for r in repeat_digests(spark.createDataFrame(rows, DOCS)).collect()}
    want = expected_cuts(rows)
    assert set(got) == set(want)
    for doc_id, (octets, removed) in want.items():
        kept = bytes(b for b, gone in zip(octets, removed) if not gone)
        r = got[doc_id]
        assert (r.n_bytes, r.n_removed) == (len(octets), sum(removed)), doc_id
        assert r.n_spans == len(re.findall(b"\1+", bytes(removed))), doc_id
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest(), doc_id


def test_strings_with_a_common_middle_are_only_named_where_more_is_alike():
    rng = random.Random(9)
    middle = words(rng, 12)[:60]
    texts = [f"{words(rng, 30)}{middle}{words(rng, 30)}".encode() for _ in range(40)]
    found = []
    for text in texts:
        octets = np.frombuffer(text, np.uint8)
        whole = np.array([len(text) - 99])  # One run with all strings of the text.
        sample, _, run = open_runs_of(octets, whole)
        assert (run % RUN_UNIT).sum() == len(text) - 99
        found += set(sample.tolist())
    assert len(found) == len(set(found))


def test_shortened_texts_keep_other_columns_and_whole_characters(spark):
    rows = [(i, t, f"run {i}") for i, t in passages(random.Random(2))]
    # The extra column has the name of a column that the operator works with.
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string")
    out = {r.doc_id: r for r in shortened_texts(docs).collect()}
    assert shortened_texts(docs).columns == docs.columns
    assert out[4].text is None and out[3].text == "" and out[1].text == rows[0][1]
    assert out[9].text.startswith("bc ") and out[9].text.endswith("end")
    assert all(out[i].run == f"run {i}" for i, *_ in rows)
    assert without_repeats(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_documents_after_all_others(spark):
    rng = random.Random(5)
    passage, own = words(rng, 40), words(rng, 40)
    rows = [(None, passage), (3, passage), (None, own), (None, own), (None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeat_digests(docs).collect())
    p, o = len(passage), len(own)
    assert got == sorted([(3, p, 0), (0, p, p), (0, o, 0), (0, o, o), (0, 0, 0)])


def test_different_texts_under_one_id_are_documents_of_their_own(spark):
    rng = random.Random(8)
    passage = words(rng, 40)
    rows = [(1, f"{words(rng, 200)} {passage}"), (1, passage), (1, passage), (2, passage)]
    names = ["runs", "kept", "removed", "repeated_in", "cut", "other", "digest", "number"]
    docs = spark.createDataFrame([(*r, *names) for r in rows], ["doc_id", "text", *names])
    whole = shortened_texts(docs)
    assert whole.columns == docs.columns
    assert all([r[n] for n in names] == names for r in whole.collect())
    # The passage stays in one of the documents with the smaller id and goes from the other.
    left = sorted((r.doc_id, r.text.count(passage)) for r in whole.select("doc_id", "text").distinct().collect())
    assert left == [(1, 0), (1, 1), (2, 0)]
    assert sum(r.n_removed for r in repeat_digests(docs).collect()) >= 2 * len(passage)


def test_one_row_of_each_group_of_copies_is_kept_whatever_the_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    # A source loaded twice, one id for two texts, and rows without ids.
    rows = [(1, a), (1, a), (2, b), (2, c), (2, b), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], f"{DOCS}, source string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    want = {(1, a, "x"), (2, b, "x"), (2, c, "x"), (None, d, "x")}
    assert kept.count() == 4 and set(map(tuple, kept.collect())) == want
    whole = corpus_pipeline.without_repeated_passages(spark, kept, "")
    assert whole.columns == docs.columns and set(map(tuple, whole.collect())) == want


def expected_groups(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} or ({tuple(found)} if found else set())
        sets[doc_id] = grams
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in ids}


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, " \t"), (4, "One two"), (5, "one  TWO"), (6, "one"), (7, words(rng, 60))]
    for _ in range(12):
        base = words(rng, 120).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows) + 1, " ".join(copy)))
    rows.append((len(rows) + 1, rows[-1][1].upper()))
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == expected_groups(rows, 3, 85)


def test_a_family_of_many_edited_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(5)
    base = words(rng, 150).split()
    rows = [(1, " ".join(base))]
    for doc_id in range(2, 241):
        copy = list(base)
        for _ in range(rng.randrange(3, 14)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
        rows.append((doc_id, " ".join(copy)))
    sizes = []

    def counted(pairs, *args):
        sizes.append(pairs.count())
        return compared(pairs, *args)

    compared = minhash.compared
    monkeypatch.setattr(minhash, "compared", counted)
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == expected_groups(rows, 3, 85)
    assert sizes[-1] < 4 * len(rows)


def test_near_duplicates_among_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, "one two"), (5, "One two"), (None, "three"), (None, None)], DOCS)
    got = sorted((r.n_shingles, r.component_id or 0, r.kept) for r in near_duplicates(rows).where("doc_id is null").collect())
    assert got == [(0, 0, True), (1, 0, True), (1, 5, False)]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
