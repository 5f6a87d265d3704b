"""Shards, the source mix, quality scores and fingerprints on small rows."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import fingerprints, mixing, quality, sharding
from marketlake.llm.words import word_hashes

DOCS = "doc_id long, text string, lang string, source string, size int, part int, tokens int"


def test_shards_are_contiguous_and_even(spark):
    texts = [(i, "é" * (i * 37 % 101)) for i in range(400)] + [(400, None), (None, "x"), (7, "again"), (401, "y" * 900)]
    docs = spark.createDataFrame([(i, t, "", "", 0, 0, 0) for i, t in texts], DOCS)
    got = sharding.byte_balanced_shards(docs, shards=5).orderBy("shard", "slot").collect()
    assert sorted((r.size, r.text_crc32) for r in got) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in texts)
    assert [r.doc_id for r in got] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    target = sum(r.size for r in got) / 5
    for shard in range(5):
        part = [r for r in got if r.shard == shard]
        assert [r.slot for r in part] == list(range(len(part)))
        assert abs(sum(r.size for r in part) - target) <= 901
    assert sharding.byte_balanced_shards(docs.limit(0)).count() == 0


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame(
        [(s, g, t, 10 + 7 * i % 50) for i, (s, g, t) in enumerate((s, g, t) for s in "abc" for g in "xy" for t in "pq")],
        "source string, lang string, topic string, tokens long")
    wanted = {"source": {"a": 5, "b": 3, "c": 2}, "lang": {"x": 1, "y": 1}, "topic": {"p": 3, "q": 1}}
    targets = {d: mixing.target_shares(cells, d, 1.0, wanted[d]) for d in wanted}
    fitted = mixing.rake(cells, targets).withColumn("mass", F.col("tokens") * F.col("weight"))
    for dim, shares in wanted.items():
        for value, mass in fitted.groupBy(dim).agg(F.sum("mass")).collect():
            assert abs(mass - shares[value] / sum(shares.values())) < 0.002


def test_values_without_a_target_leave_the_mix(spark):
    docs = spark.createDataFrame([(i, "some words here", f"s{i % 3}", "en") for i in range(300)],
                                 "doc_id long, text string, source string, lang string")
    mixed = mixing.mix_to_targets(docs, keep=0.2, wanted={"source": {"s0": 1}})
    assert {r.source for r in mixed.where("sampled").join(docs, "doc_id").select(docs["source"]).collect()} == {"s0"}


def test_mix_draws_the_share_it_promises(spark):
    docs = spark.createDataFrame(
        [(i, "word " * (1 + i % 9), None if i % 11 == 0 else "en", "big" if i % 3 else f"s{i % 5}", 0, 0, 0)
         for i in range(3000)] + [(None, None, None, None, 0, 0, 0)] * 2, DOCS)
    mixed = mixing.mix_to_targets(docs, keep=0.5).cache()
    assert mixed.count() == 3002
    drawn = mixed.where("sampled").agg(F.sum("tokens")).first()[0] / mixed.agg(F.sum("tokens")).first()[0]
    assert abs(drawn - 0.5) < 0.04
    left = mixing.sample_to_targets(docs, keep=0.5)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in mixed.where("sampled").collect()}
    assert mixing.mix_to_targets(docs.limit(0)).count() == 0


def good_and_bad(n):
    rng = np.random.default_rng(5)
    vocabulary = [f"{a}{b}" for a in ("stone", "river", "light", "paper") for b in ("", "s", "ed", "er", "ing")]
    for i in range(n):
        words = list(rng.choice(vocabulary, 60))
        good = i % 3 > 0
        yield i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), int(good)


def test_quality_on_held_out_labels(spark):
    made = list(good_and_bad(300))
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 4}", 0, 0, 0) for i, t, _ in made]
                                 + [(None, None, None, None, 0, 0, 0), (900, "", "en", "s1", 0, 0, 0)], DOCS)
    labels = spark.createDataFrame([(i, g) for i, _, g in made[:150]] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    scores = {r.doc_id: r.kept for r in quality.score_documents(docs, labels).collect()}
    assert len(scores) == 302
    assert np.mean([scores[i] == bool(g) for i, _, g in made[150:]]) > 0.98
    left = quality.keep_good(docs, labels)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, kept in scores.items() if kept}
    assert quality.score_documents(docs, labels.limit(0)).where("kept").count() == 302
    assert quality.score_documents(docs.limit(0), labels).count() == 0


def test_small_sites_lean_on_their_parents(spark):
    rows = [("bad", "a", 0.1)] * 200 + [("good", "a", 0.9)] * 200 + [("good", "few", 0.1)]
    priors = {(r.host, r.path): r for r in quality.site_priors(
        spark.createDataFrame(rows, "host string, path string, chance double")).collect()}
    assert priors["bad", "a"].host_prior < 0.2 < 0.8 < priors["good", "a"].host_prior
    assert 0.1 < priors["good", "few"].path_prior


def test_fingerprints_follow_shared_terms(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"t{j}" for j in rng.integers(0, 4000, 200)) for _ in range(60)]
    near = texts[0].split()
    near[:10] = ["changed"] * 10
    docs = spark.createDataFrame([(i, t, "", "", 0, 0, 0) for i, t in enumerate(
        [*texts, " ".join(near), texts[0], None, "", "the " * 50_000])], DOCS)
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(docs).collect()}
    assert found[0] == found[61] and found[62] == found[63]
    assert fingerprints.likeness(found[0], found[60]) > 0.6
    assert fingerprints.likeness(found[0], found[1]) < 0.3
    assert fingerprints.fingerprint_documents(docs.limit(0)).count() == 0


def test_word_hashes_depend_on_the_word_alone():
    text = "Ab \x0bé ab\x1c " + "q" * 3_000_000 + " ab"
    hashes = word_hashes(text)
    assert len(hashes) == 5
    assert hashes[0] == hashes[4] != hashes[2]
    assert not len(word_hashes(" \t"))
