"""Hard negatives, dataset manifests and the language model against brute force, on small rows with odd cases."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import language_model, manifest, negatives


def brute_negatives(rows, anchors, k, percent):
    scaled = {i: (np.floor(256 * np.array(v)), label) for i, v, label in rows}

    def best(pool):
        return sorted(((int(scaled[a][0] @ scaled[i][0]), i) for i in pool), key=lambda x: (-x[0], x[1]))

    out = set()
    for a in anchors:
        positives = best(i for i in scaled if scaled[i][1] == scaled[a][1] and i != a)[:k]
        others = best(i for i in scaled if scaled[i][1] != scaled[a][1])
        for score, p in positives:
            found = [(s, i) for s, i in others if percent * score <= 100 * s <= 100 * score][:k]
            out |= {(a, p, n + 1, i, score, s) for n, (s, i) in enumerate(found)}
    return out


def test_negatives_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.4) for _ in range(6)], i % 4) for i in range(700)]
    rows += [(i, rows[i % 9][1], i % 4) for i in range(700, 760)]  # ties across labels
    rows += [(800, [0.0] * 6, 1), (900, [0.0] * 6, 2)]
    odd = [(1000, None, 1), (1001, [0.1] * 6, None), (1100, [0.1, None, 0.1, 0.1, 0.1, 0.1], 1),
           (1200, [math.nan] * 6, 2), (1300, [math.inf] * 6, 2), (None, [0.5] * 6, 2)]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows + odd],
                                 "vec_id long, embedding array<double>, label int, id string, score int")
    got = negatives.mine_negatives(docs, F.col("vec_id") % 100 == 0, positives=4, negatives=4, percent=70)
    want = brute_negatives(rows, [i for i, _, _ in rows if i % 100 == 0], 4, 70)
    assert {tuple(r) for r in got.collect()} == want
    assert len(want) > 50
    assert negatives.mine_negatives(docs.limit(0), F.lit(True)).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(digests):
    """The root and every leaf's siblings, an empty one where a node is alone."""
    paths, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 2):
            pair = nodes[at:at + 2]
            for side, (_, leaves) in enumerate(pair):
                for leaf in leaves:
                    paths[leaf].append(pair[1 - side][0] if len(pair) == 2 else "")
            above.append((sha(*[d for d, _ in pair]), sum([leaves for _, leaves in pair], [])))
        nodes = above
    return nodes[0][0], paths


@pytest.mark.parametrize("sizes", [{"en": 300, None: 1, "": 2, "de": 129}, {"en": 1}, {"a": 2, "b": 1}])
def test_manifest_equals_brute_force(spark, sizes):
    rows = [(i * 10 + n, lang, f"text {i}") for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, text string, root string, lo int")
    digest = manifest.record_digest("doc_id", "lang", "text")
    got = manifest.build_manifest(docs.withColumn("leaf", digest)).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()

    groups = defaultdict(list)
    for i, lang, text in sorted(rows, key=lambda r: r[0]):
        values = [str(i), lang, text]
        groups[lang].append((i, sha(*["-" if v is None else f"{len(v)}:{v}" for v in values])))
    order = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: brute_tree([d for _, d in groups[g]]) for g in order}
    root, tops = brute_tree([trees[g][0] for g in order])
    want = {i: (d, trees[g][0], root, path + top) for g, top in zip(order, tops, strict=True)
            for (i, d), path in zip(groups[g], trees[g][1], strict=True)}
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [s.digest for s in r.path]) for r in got} == want
    assert all(r.folded == root for r in got)
    assert "lo" in got[0] and len(got[0]) == len(set(got[0].asDict()))


def test_manifest_finds_changed_records_and_takes_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (3, None)], "doc_id long, lang string")
    built = manifest.build_manifest(docs.withColumn("leaf", manifest.record_digest("doc_id", "lang")))
    forged = manifest.fold(manifest.record_digest(F.lit(7), F.lit("a")), F.col("path"))
    assert [(r.right, r.wrong) for r in built.select(
        (manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("right"),
        (forged == F.col("root")).alias("wrong")).collect()] == [(True, False)] * 4
    assert manifest.build_manifest(docs.limit(0).withColumn("leaf", F.lit("x"))).count() == 0


class BruteKatz:
    def __init__(self, texts):
        self.words, pairs = Counter(), Counter()
        for text in texts:
            tokens = self.tokens(text)
            self.words.update(tokens)
            pairs.update(zip([0, *tokens], tokens, strict=False))
        self.size, self.kept, pair_kept = sum(self.words.values()), self.discounts(self.words), self.discounts(pairs)
        self.left = sum(c - self.kept(c) for c in self.words.values())
        self.after = defaultdict(dict)
        for (context, word), n in pairs.items():
            self.after[context][word] = (n, pair_kept(n))

    @staticmethod
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        limit = 6 * n[6] / n[1] if n[1] else 0
        keep = {}
        for r in range(1, 6):
            value = ((r + 1) * n[r + 1] / (r * n[r]) - limit) / (1 - limit) if 0 < limit < 1 and n[r] else 1
            keep[r] = value if 0 < value <= 1 else 1
        return lambda c: c * keep.get(c, 1)

    def word(self, word):
        count = self.words[word]
        return (self.kept(count) if count else self.left or 1) / (self.size + (not self.left)) if self.size else 1

    def pair(self, word, context):
        known = self.after.get(context)
        if not known:
            return self.word(word)
        left = sum(n - kept for n, kept in known.values())
        total = sum(n for n, _ in known.values()) + (left <= 0)
        if word in known:
            return known[word][1] / total
        return (left if left > 0 else 1) / total / (1 - sum(map(self.word, known))) * self.word(word)

    def score(self, text):
        tokens = self.tokens(text)
        return sum(math.log10(self.pair(w, c)) for c, w in zip([0, *tokens], tokens, strict=False))


def test_language_model_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 4000)  # several parts even here
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randint(1, 60))) for _ in range(600)]
    texts += [None, "", " \n", "W1 w1\tw1", "w2 " * 3000]
    unseen = ["w1 never seen words w2", "w9 w8 w7", "new", *texts[:50]]
    brute = BruteKatz(texts)
    assert brute.left > 0
    for context in (0, "w1", "w9", "never"):
        assert math.isclose(sum(brute.pair(w, context) for w in [*brute.words, "never"]), 1)

    def table(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id int, text string, ids string, part int")

    model = language_model.fit_model(table(texts))
    assert model.vocabulary.parts > 5
    for rows in (texts, unseen):
        got = {r.doc_id: r for r in language_model.score_texts(model, table(rows)).collect()}
        assert len(got) == len(rows)
        for i, text in enumerate(rows):
            tokens = brute.tokens(text)
            assert got[i].n_tokens == len(tokens) and got[i].train_tokens == brute.size
            assert got[i].n_known == sum(t in brute.words for t in tokens)
            assert math.isclose(got[i].score, brute.score(text), rel_tol=1e-9)
            assert math.isclose(got[i].base_score, sum(
                math.log10((brute.words[t] + 0.1) / (brute.size + 0.1 * (len(brute.words) + 1))) for t in tokens), rel_tol=1e-9)


def test_language_model_without_counts_to_discount(spark):
    few = spark.createDataFrame([(1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    brute = BruteKatz(["a b", "a b", "c"])
    scores = language_model.score_texts(language_model.fit_model(few), few).collect()
    assert sorted(r.score for r in scores) == pytest.approx(sorted(map(brute.score, ["a b", "a b", "c"])))
    nothing = language_model.fit_model(few.limit(0))
    assert {(r.n_known, r.base_score, r.score) for r in language_model.score_texts(nothing, few).collect()} == {(0, 0, 0)}
    assert language_model.score_texts(nothing, few.limit(0)).count() == 0
