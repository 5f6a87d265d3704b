"""Exact and near deduplication against brute force, on small rows with odd cases."""

import hashlib
import random
import re

import pytest

from marketlake.llm import components, exact_dedup, near_dedup
from marketlake.llm.components import connect

SCHEMA = "doc_id long, text string, digest string, doc string, row int"
WORDS = [f"w{i}" for i in range(60)]


def rows(texts):
    # Columns named like the operators' own ones must not disturb them.
    return [(i, t, "x", "y", 1) for i, t in texts]


TEXTS = [
    (5, "same text"), (2, "same  text"), (9, "same\ttext"), (7, None), (8, ""), (3, " \n"),
    (1, " ".join(WORDS)), (4, " ".join(WORDS[:-2] + ["new", "end"])), (6, " ".join(WORDS[10:] + WORDS[:9])),
    (10, "one"), (11, "ONE"), (12, "long " * 40_000), *[(i, "frequent") for i in range(20, 60)],
]


def test_exact_copies_equal_brute_force(spark):
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA)
    groups = {}
    for i, t in TEXTS:
        key = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest()
        groups.setdefault(key, []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, key) for key, g in groups.items() for _, i in g}
    for support in (0.001, 0.3):  # every text frequent, and only one
        got = {r[0]: tuple(r[1:]) for r in exact_dedup.copy_groups(docs, support=support).collect()}
        assert got == want
        left = exact_dedup.drop_copies(docs, support=support)
        assert left.columns == docs.columns
        assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, w in want.items() if w[2])


def test_repeated_rows_and_null_ids_keep_one_copy(spark):
    docs = spark.createDataFrame(rows([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]), SCHEMA)
    assert sum(r.kept for r in exact_dedup.copy_groups(docs).collect()) == 2
    assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == ["a", "b"]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_components(texts, size):
    sets = {i: shingles(t, size) for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_groups_equal_brute_force(spark):
    # A chain of copies in which neighbours are alike and the ends are not.
    chain = [(100 + i, " ".join(WORDS[i:] + [f"n{j}" for j in range(i)])) for i in range(12)]
    texts = [t for t in TEXTS if t[0] < 30] + chain
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in near_dedup.near_groups(docs, shingle_words=2).collect()}
    assert got == brute_components(texts, 2)
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, w in brute_components(texts, 5).items() if w[2]}


def test_near_groups_of_edited_copies_equal_brute_force(spark):
    # Light and heavy edits of one text, and light edits of the heavy ones: those are
    # linked with each other only, by words that the rest of the group lacks.
    rng = random.Random(7)
    base = [f"b{i}" for i in range(150)]

    def edited(words, count, tag):
        words = list(words)
        for i in rng.sample(range(len(words)), count):
            words[i] = f"{tag}-{i}" if rng.random() < 0.7 else rng.choice(base)
        return words

    copies = [edited(base, rng.randint(0, 16), f"e{i}") for i in range(70)]
    heavy = [edited(base, 20, f"h{i}") for i in range(8)]
    copies += heavy + [edited(words, 2, f"k{i}") for i, words in enumerate(heavy)]
    rng.shuffle(copies)
    texts = [(i, " ".join(words)) for i, words in enumerate(copies)]
    want = brute_components(texts, 2)
    assert len({w[1] for w in want.values()}) > 5
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    assert {r[0]: tuple(r[1:]) for r in near_dedup.near_groups(docs, shingle_words=2).collect()} == want


def test_pairs_of_near_copies_grow_no_faster_than_their_group(spark, monkeypatch):
    # Copies of one text with up to a fifth of the words edited: the least edited ones settle the rest.
    rng = random.Random(3)
    texts = [(0, " ".join(f"b{i}" for i in range(150)))]
    for row in range(1, 400):
        edits = set(rng.sample(range(150), row % 30))
        texts.append((row, " ".join(f"e{row}-{i}" if i in edits else f"b{i}" for i in range(150))))
    counts, later_pairs = [], near_dedup.later_pairs

    def counted(*args):
        pairs = later_pairs(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "later_pairs", counted)
    groups = near_dedup.near_groups(spark.createDataFrame(rows(texts), SCHEMA), shingle_words=2).collect()
    base = shingles(texts[0][1], 2)
    near = {i for i, t in texts if 100 * len(base & shingles(t, 2)) >= 80 * len(base | shingles(t, 2))}
    assert {r.doc_id for r in groups if r.component_id == 0} == near
    assert sum(counts) < len(texts)


def test_measured_nodes_still_meet_unmeasured_ones(spark):
    # Node 1 is the first pivot; nodes 2 and 5 share too little with it to be linked through it alone.
    members = spark.createDataFrame(
        [(7, 1, 0.1, 3, 1, None, None), (7, 2, 0.2, 3, 1, 100, 40), (7, 3, 0.3, 3, 1, None, None),
         (8, 1, 0.1, 3, 1, None, None), (8, 2, 0.2, 3, 1, 100, 40), (8, 5, 0.5, 3, 1, 100, 40)],
        "bucket long, node long, luck double, size long, first long, n long, both long")
    stars = spark.createDataFrame([], "node long, root long")
    pairs = near_dedup.later_pairs(members, stars, 0, 4, 80).collect()
    assert {tuple(sorted(pair)) for pair in pairs} == {(2, 3)}


def test_near_groups_without_ids_or_rows(spark):
    docs = spark.createDataFrame(rows([(None, "a b c"), (None, "a b c"), (3, "a b c")]), SCHEMA)
    assert sorted((r.doc_id or 0, r.kept) for r in near_dedup.near_groups(docs).collect()) == [
        (0, True), (0, True), (3, True)]
    empty = docs.limit(0)
    assert near_dedup.near_groups(empty).count() == exact_dedup.copy_groups(empty).count() == 0
    assert exact_dedup.drop_copies(empty).count() == near_dedup.drop_near_copies(empty).count() == 0


def test_posterior_bound_keeps_true_pairs():
    needed = near_dedup.needed_matches(0.8, 1e-6)
    assert list(needed.values()) == sorted(needed.values())
    assert needed[140] < 0.8 * 140


@pytest.mark.parametrize("few", [0, 200_000])
def test_components_of_a_long_path(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_EDGES", few)
    path = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (7, 7)], "node long, root long")
    found = {r.node: r.root for r in connect(path).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 51: 50}
