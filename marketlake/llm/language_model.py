"""A bigram language model with Katz backoff, trained and applied in partitioned tables.

Counts up to five are discounted by Good-Turing, which leaves some probability for
words that never followed a context.  A context's backoff weight spreads exactly what
is left over them in proportion to their own probability, and what single words leave
goes to unknown ones.  All probabilities after any context therefore add up to one.

Counts are partitioned by word, so that all that is known of a word lies in one place;
very common words are dealt out by their context instead, and the few figures about
them travel with the tasks.  Word pairs are packed into arrays, one row for each part
and batch of texts.  A text's score is the sum over its words of

* the pair's discounted count, or the word's own probability if the pair is new,
* less the total of the word as a context of the next one,

both known where the word is, and for new pairs the weight of their context, which is
looked up in that context's part.  The most frequent pairs, of bounded number, are
settled where a text is read.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import materialize, small_batches, text_or_empty
from marketlake.llm.words import mix, word_hashes

#: Bits of a word's hash that are kept.
BITS = 48
#: Stand-ins for the end of a text, which is a token, and for its start, which is a context only.
END, START = (np.uint64(x) for x in (1, 2))
CHUNK_TOKENS = 300_000
#: Texts are scored in so many passes, which bounds the disk that their words take on the way.
PASSES = 3
#: Text whose word pairs are held by one part of the tables.
PART_BYTES = 8 << 20
#: Good-Turing discounts counts up to this one.
DISCOUNTED = 5
#: Documents in which very common words are sought; that decides where rows go, not any result.
SAMPLE = 2000
#: A word of at least this share of the tokens is common; there are at most 1 / COMMON.
COMMON = 0.001
#: Parts of a score are summed as whole numbers of this fraction, which pack better.
FRACTION = 2 ** 30
#: The most frequent pairs travel with the tasks as well, this many at most.
FREQUENT = 200_000
PAIRS = "part int, words binary, contexts binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """The array's bytes, first all lowest ones: runs of equal bytes then compress away."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted values as the steps between distinct ones, each with its number of rows."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    steps, rows = np.diff(values[starts], prepend=np.uint64(0)), np.diff(starts, append=len(values))
    return pack(np.concatenate([steps, rows.astype(np.uint64)]))


def unpack_sorted(data: bytes) -> np.ndarray:
    steps, rows = unpack(data).reshape(2, -1)
    return np.repeat(np.cumsum(steps, dtype=np.uint64), rows.astype(np.int64))


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted keys stand in the sorted ones, and which are there at all."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the wanted keys, 0 for those that are missing, and which are there."""
    at, known = look_up(keys, wanted)
    return (np.where(known, values[at], 0) if len(keys) else np.zeros(len(wanted), values.dtype)), known


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mix(words * np.uint64(3) + mix(contexts))


def text_words(text: str) -> np.ndarray:
    return np.append(word_hashes(text) >> np.uint64(64 - BITS), END)


def summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct sorted keys with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    return [keys[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values)]


def discounts(counts: np.ndarray) -> np.ndarray:
    """What Good-Turing leaves of a count of 0, 1, 2 ... (the last for all larger ones).

    ``counts`` says how many n-grams were seen once, twice and so on.  A count keeps its
    full value where these are too few or too uneven to tell.
    """
    keep = np.ones(DISCOUNTED + 2)
    once, beyond = counts[0], (DISCOUNTED + 1) * counts[DISCOUNTED]
    if 0 < beyond < once:
        for r in range(1, DISCOUNTED + 1):
            if counts[r - 1]:
                value = ((r + 1) * counts[r] / (r * counts[r - 1]) - beyond / once) / (1 - beyond / once)
                keep[r] = value if 0 < value <= 1 else 1.0
    return keep


@dataclass
class Vocabulary:
    """Figures about single words that every task needs: totals, and all of the common words."""
    parts: int
    common: np.ndarray
    counts: np.ndarray
    tokens: int = 0
    types: int = 0
    keep: np.ndarray | None = None
    left: float = 0.0
    pair_keep: np.ndarray | None = None
    log_total: np.ndarray | None = None
    log_weight: np.ndarray | None = None

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Logarithms of single words' probabilities with 0.1 added to every count."""
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.types + 1)))

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """What discounts leave of the counts of pairs."""
        return counts * self.pair_keep[np.minimum(counts, DISCOUNTED + 1)]

    def part(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Where a pair is kept."""
        return self.home(np.where(look_up(self.common, words)[1], contexts, words))

    def home(self, contexts: np.ndarray) -> np.ndarray:
        """Where a context's own figures are kept."""
        return (contexts % np.uint64(self.parts)).astype(np.int32)

    def word_counts(self, keys: np.ndarray, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Counts of words, from those of a part and the common ones; 0 for unknown words."""
        shared, common = find(self.common, self.counts, words)
        return np.where(common, shared, find(keys, counts, words)[0])

    def total(self, keys: np.ndarray, totals: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Logarithms of the words' totals as contexts; 0 for the end of a text and unknown words."""
        shared, common = find(self.common, self.log_total, words)
        return np.where(common, shared, find(keys, totals, words)[0])

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of a word by its count; a count of 0 stands for all unknown words together."""
        if not self.tokens:
            return np.ones(len(counts))
        kept = counts * self.keep[np.minimum(counts, DISCOUNTED + 1)]
        # Without a discount, unknown words get the weight of one more token.
        spare = self.left if self.left > 0 else 1.0
        return np.where(counts > 0, kept, spare) / (self.tokens + (self.left == 0))


@dataclass
class FrequentPairs:
    """Sorted keys of pairs, with the count of the word and all that the pair adds to a score."""
    keys: np.ndarray
    counts: np.ndarray
    score: np.ndarray


@dataclass
class KatzModel:
    """``pairs`` and ``contexts`` hold one row of packed arrays for each part."""
    vocabulary: Vocabulary
    pairs: DataFrame
    contexts: DataFrame
    frequent: FrequentPairs


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """About ``CHUNK_TOKENS`` tokens at a time: the documents' ids and lengths, and all their words."""
    return_memory()
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"], batch["text"], strict=True):
            ids.append(doc_id)
            texts.append(text_words(text))
            size += len(texts[-1])
            if size >= CHUNK_TOKENS:
                yield ids, *_joined(texts)
                ids, texts, size = [], [], 0
    if ids:
        yield ids, *_joined(texts)


def _joined(texts: list[np.ndarray]) -> tuple:
    return np.array([len(t) for t in texts]), np.concatenate(texts)


def distinct(words: np.ndarray, lengths: np.ndarray, by_document: bool) -> tuple:
    """Distinct pairs of a word and its context, in their order, with their counts.

    ``by_document`` counts each text on its own and gives the texts' places too.
    """
    places, names = pd.factorize(np.append(words, START))
    order = np.argsort(names)
    ranks = np.empty(len(names), np.uint64)
    ranks[order] = np.arange(len(names), dtype=np.uint64)
    names, places = names[order], ranks[places]
    # Every text starts anew; the last place is that of the start.
    before = np.roll(places, 1)[:-1]
    before[np.cumsum(lengths)[:-1]] = places[-1]
    size, many = np.uint64(len(names)), np.uint64(len(lengths) if by_document else 1)
    code = places[:-1] * size + before
    if by_document:
        code = code * many + np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    code, counts = np.unique(code, return_counts=True)
    pair = code // many
    return names[pair // size], names[pair % size], counts, (code % many).astype(np.uint32)


def by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the places of its rows, in their order."""
    # Numpy sorts short integers by radix, in a fraction of the time.
    order = np.argsort(parts.astype(np.uint16) if len(parts) and parts.max() < 1 << 16 else parts, kind="stable")
    starts = np.flatnonzero(np.diff(parts[order], prepend=-1))
    for rows in np.split(order, starts[1:]):
        if len(rows):
            yield int(parts[rows[0]]), rows


def return_memory() -> None:
    """Have freed arrays go back to the system at once, as a worker serves many stages."""
    allocator = getattr(ctypes.CDLL(None), "mallopt", None)
    if allocator:  # of the GNU C library; -3 names the size from which memory is mapped
        allocator(-3, 1 << 20)


def streamed(batches: Iterator[pd.DataFrame]) -> Iterator:
    return_memory()
    return (row for batch in batches for row in batch.itertuples(index=False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back; the shuffle behind it, as large as the corpus, is deleted at once."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(key, before)


def plan_parts(texts: DataFrame) -> Vocabulary:
    """How many parts the tables get, and which words are too common for one."""
    size = texts.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, words in chunks(batches):
            names, n = np.unique(words, return_counts=True)
            often = n >= COMMON * len(words) / 2
            yield pd.DataFrame({"word": [-1, *names[often].astype(np.int64)], "n": [len(words), *n[often]]})

    sample = texts.sample(min(1.0, SAMPLE / max(1, size["rows"])), seed=0)
    found = (sample.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n")).limit(int(1 / COMMON) + 1).collect())
    common = [r["word"] for r in found[1:] if r["n"] >= COMMON * found[0]["n"]]
    common = np.unique(np.array([*common, int(START), int(END)], np.uint64))
    return Vocabulary(max(1, -(-(size["bytes"] or 0) // PART_BYTES)), common, np.zeros(len(common), np.int64))


def size_class(counts: np.ndarray) -> np.ndarray:
    """Counts in some hundred classes, each a ninth wider than the one before."""
    return (8 * np.log2(counts)).astype(np.int64)


def merge_pairs(rows: pd.DataFrame, vocabulary: Vocabulary) -> pd.DataFrame:
    """A part's word pairs with their counts over all chunks, and figures to add up."""
    columns = [np.concatenate([read(x) for x in rows[name]]) for name, read in (
        ("words", unpack_sorted), ("contexts", unpack), ("counts", lambda x: unpack(x, np.uint32)))]
    order = np.lexsort(columns[1::-1])
    for i in range(3):
        columns[i] = columns[i][order]
    words, contexts, counts = columns
    starts = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])]))
    words, contexts, counts = words[starts], contexts[starts], np.add.reduceat(counts, starts, dtype=np.int64)
    names, totals = summed(words, counts)
    at, common = look_up(vocabulary.common, names)
    spectrum = [np.bincount(np.minimum(x, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()
                for x in (totals[~common], counts)]
    return pd.DataFrame([(rows["part"].iloc[0], pack_sorted(words), pack(contexts), pack(counts), *spectrum,
                          np.bincount(size_class(counts)).tolist(), int((~common).sum()), int(totals.sum()),
                          at[common].tolist(), totals[common].tolist())],
                        columns=["part", "words", "contexts", "counts", "word_spectrum", "pair_spectrum", "pair_sizes",
                                 "types", "tokens", "common", "common_counts"])


def count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per part: its distinct word pairs with their counts, and figures to add up."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, lengths, words in chunks(batches):
            words, contexts, counts, _ = distinct(words, lengths, by_document=False)
            for part, at in by_part(vocabulary.part(words, contexts)):
                yield pd.DataFrame([(part, pack_sorted(words[at]), pack(contexts[at]), pack(counts[at].astype(np.uint32)))],
                                   columns=["part", "words", "contexts", "counts"])

    return stored(texts.mapInPandas(count, PAIRS).groupBy("part").applyInPandas(
        lambda rows: merge_pairs(rows, vocabulary),
        PAIRS + ", word_spectrum array<long>, pair_spectrum array<long>, pair_sizes array<long>, types long, tokens long,"
                " common array<long>, common_counts array<long>"), "word-pairs")


def complete(vocabulary: Vocabulary, pairs: DataFrame) -> None:
    """Add up what the parts know of the whole corpus."""
    each = [F.sum(F.get(name, F.lit(i))) for name in ("word_spectrum", "pair_spectrum") for i in range(DISCOUNTED + 1)]
    row = [x or 0 for x in pairs.agg(F.sum("types"), F.sum("tokens"), *each).first()]
    shared = pairs.select(F.explode(F.arrays_zip("common", "common_counts")).alias("c"))
    for r in shared.groupBy("c.common").agg(F.sum("c.common_counts").alias("n")).collect():
        vocabulary.counts[r["common"]] = r["n"]
    counts = vocabulary.counts
    words = np.array(row[2:3 + DISCOUNTED]) + [(counts == r).sum() for r in range(1, DISCOUNTED + 2)]
    vocabulary.types, vocabulary.tokens = row[0] + int((counts > 0).sum()), row[1]
    vocabulary.keep = discounts(words)
    vocabulary.pair_keep = discounts(np.array(row[3 + DISCOUNTED:]))
    vocabulary.left = float(sum((1 - vocabulary.keep[r]) * r * words[r - 1] for r in range(1, DISCOUNTED + 1)))


def context_sums(row: tuple, vocabulary: Vocabulary) -> list[np.ndarray]:
    """The contexts of a part's pairs, with the sums of their counts, of what discounts
    left of these, and of the probabilities that the words have on their own."""
    words, counts = unpack_sorted(row.words), unpack(row.counts, np.int64)
    lower = vocabulary.probability(vocabulary.word_counts(*summed(words, counts), words))
    left = counts - vocabulary.kept(counts)
    return summed(unpack(row.contexts), counts, left, lower)


def weigh_contexts(pairs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per part: its contexts with the logarithms of their totals and backoff weights."""
    names = ["part", "contexts", "counts", "left", "lower"]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in streamed(batches):
            contexts, *sums = context_sums(row, vocabulary)
            yield pd.DataFrame([(part, pack_sorted(contexts[rows]), *(x[rows].tobytes() for x in sums)) for part, rows
                                in by_part(vocabulary.home(contexts))], columns=names)

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        columns = [np.concatenate([np.frombuffer(x, kind) for x in rows[name]])
                   for name, kind in (("counts", np.int64), ("left", float), ("lower", float))]
        contexts, counts, left, lower = summed(np.concatenate([unpack_sorted(x) for x in rows["contexts"]]), *columns)
        # A context whose counts were all kept gets one more, which goes to new words.
        kept = left <= 0
        weight = np.where(kept, 1.0, left) / (1 - lower)
        return pd.DataFrame([(rows["part"].iloc[0], pack_sorted(contexts), np.log10(counts + kept).tobytes(),
                              np.log10(weight).tobytes())], columns=["part", "contexts", "log_total", "log_weight"])

    return stored(pairs.select("words", "contexts", "counts").mapInPandas(
        gather, "part int, contexts binary, counts binary, left binary, lower binary").groupBy("part").applyInPandas(
            weigh, "part int, contexts binary, log_total binary, log_weight binary"), "word-contexts")


def frequent_pairs(vocabulary: Vocabulary, pairs: DataFrame, contexts: DataFrame) -> FrequentPairs:
    """The pairs of the highest counts, as many whole classes of counts as fit."""
    sizes = pairs.select(F.posexplode("pair_sizes").alias("size", "n")).groupBy("size").agg(F.sum("n").alias("n"))
    least, number = 1 << 10, 0
    for row in sizes.orderBy(F.desc("size")).collect():
        number += row["n"]
        if number > FREQUENT:
            break
        least = row["size"]

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in streamed(batches):
            words, counts = unpack_sorted(row.words), unpack(row.counts, np.int64)
            totals, often = summed(words, counts), size_class(counts) >= least
            words, counts, after = words[often], counts[often], unpack(row.contexts)[often]
            score = np.log10(vocabulary.kept(counts)) - vocabulary.total(
                unpack_sorted(row.names or b""), np.frombuffer(row.log_total or b""), words)
            yield frame([{"keys": pair_keys(words, after).tobytes(), "score": score.tobytes(),
                          "counts": vocabulary.word_counts(*totals, words).tobytes()}], PICKED)

    own = contexts.select("part", F.col("contexts").alias("names"), "log_total")
    rows = pairs.select("part", "words", "contexts", "counts").join(own, "part", "left").mapInPandas(pick, PICKED).collect()
    keys, counts, score = (np.frombuffer(b"".join(r[name] for r in rows), kind) for name, kind in (
        ("keys", np.uint64), ("counts", np.int64), ("score", float)))
    order = np.argsort(keys)
    return FrequentPairs(keys[order], counts[order], score[order])


def fit_model(docs: DataFrame, text_col: str = "text") -> KatzModel:
    """Learn from all whole texts.

    A-Z are lower-cased and tokens are the words between ASCII white space and one end
    for each text; a null text counts as empty.  Repeated texts count each time.
    An empty table gives a model to which every word is unknown.
    """
    texts = small_batches(docs).select(F.lit("").alias("id"), text_or_empty(text_col).alias("text"))
    vocabulary = plan_parts(texts)
    pairs = count_pairs(texts, vocabulary)
    complete(vocabulary, pairs)
    contexts = weigh_contexts(pairs, vocabulary)
    common = vocabulary.common
    vocabulary.log_total, vocabulary.log_weight = np.zeros(len(common)), np.zeros(len(common))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in streamed(batches):
            at, known = look_up(unpack_sorted(row.contexts), common)
            yield pd.DataFrame({"i": np.flatnonzero(known), "log_total": np.frombuffer(row.log_total)[at[known]],
                                "log_weight": np.frombuffer(row.log_weight)[at[known]]})

    for r in contexts.mapInPandas(pick, "i long, log_total double, log_weight double").collect():
        vocabulary.log_total[r["i"]], vocabulary.log_weight[r["i"]] = r["log_total"], r["log_weight"]
    return KatzModel(vocabulary, pairs, contexts, frequent_pairs(vocabulary, pairs, contexts))


TOKENS = "part int, chunk long, words binary, contexts binary, counts binary, docs binary"
DOCS = "ids array<string>, lengths array<long>"
SUMS = "known binary, base binary, score binary"
ALL = f"{TOKENS}, {DOCS}, {SUMS}, asked binary"
CHUNK_SUMS = f"chunk long, docs binary, {SUMS}"
PICKED = "keys binary, counts binary, score binary"


def frame(records: list[dict], *schemas: str) -> pd.DataFrame:
    """Records with all columns of the schemas; what they lack is null."""
    columns = [field.split()[0] for schema in schemas for field in schema.split(", ")]
    return pd.DataFrame({c: pd.Series([r.get(c) for r in records], dtype=object) for c in columns})


def in_frames(records: Iterator[dict], schema: str) -> Iterator[pd.DataFrame]:
    """Records a hundred at a time, as a table of its own costs more than most of them."""
    return (frame(list(some), schema) for some in batched(records, 100))


def beside_tables(rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """The rows of each part in one stream, behind that part of the tables."""
    for table in tables:
        rows = rows.unionByName(table.withColumn("chunk", F.lit(-1).cast("long")), allowMissingColumns=True)
    return rows.repartition("part").sortWithinPartitions("part", "chunk")


def sums(docs: np.ndarray, score: np.ndarray, known: np.ndarray | None = None, base: np.ndarray | None = None) -> dict:
    """Packed sums of every document that has some, to nine decimals."""
    places = np.flatnonzero(np.bincount(docs))
    known, base, score = (np.zeros(len(places)) if x is None else np.bincount(docs, x)[places]
                          for x in (known, base, score))
    return {"docs": pack(places.astype(np.uint32)), "known": pack(known.astype(np.int64)),
            "base": pack(np.rint(base * FRACTION).astype(np.int64)), "score": pack(np.rint(score * FRACTION).astype(np.int64))}


def score_words(vocabulary: Vocabulary, tokens: DataFrame, pairs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Sums of all that the words' parts know, and new pairs whose context lies in another part."""
    nothing = np.empty(0, np.uint64), np.empty(0, np.int64)

    def results(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        part = None
        for row in streamed(batches):
            if row.part != part:
                part, counted, paired, totals = row.part, nothing, nothing, nothing
            if row.chunk < 0 and row.log_total is not None:
                totals = unpack_sorted(row.contexts), np.frombuffer(row.log_total)
                continue
            if row.ids is not None:
                yield row._asdict()
                continue
            words, after, counts = unpack_sorted(row.words), unpack(row.contexts), unpack(row.counts, np.int64)
            if row.chunk < 0:
                counted, paired = summed(words, counts), summed(pair_keys(words, after), counts)
                continue
            docs = unpack(row.docs, np.uint32)
            seen = vocabulary.word_counts(*counted, words)
            both, old = find(*paired, pair_keys(words, after))
            score = np.log10(np.where(old, vocabulary.kept(both),
                                      vocabulary.probability(seen)))
            # The word is also the context of the next one.
            score -= vocabulary.total(*totals, words)
            weight, common = find(vocabulary.common, vocabulary.log_weight, after)
            score += np.where(old, 0, weight)
            asked = ~old & ~common
            yield {"chunk": row.chunk, "contexts": pack(after[asked]), "counts": pack(counts[asked]),
                   "asked": pack(docs[asked]),
                   **sums(docs, counts * score, counts * (seen > 0), counts * vocabulary.base(seen))}

    return stored(beside_tables(tokens, pairs.select("part", "words", "contexts", "counts"), contexts)
                       .select(*frame([], ALL).columns, "log_total")
                       .mapInPandas(lambda batches: in_frames(results(batches), ALL), ALL), "word-scores")


def score_texts(model: KatzModel, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    ``score`` is the model's base-10 logarithm of the text's probability, ``base_score``
    that of single words with 0.1 added to every count.  ``n_known`` counts the tokens
    that the model was trained on.  A null text counts as empty and is one token, the
    end.  Rows that share an id, or have none, are scored each on its own; other columns
    are not carried, and an empty table gives no rows.
    """
    vocabulary, frequent = model.vocabulary, model.frequent
    start = find(vocabulary.common, vocabulary.log_total, np.array([START]))[0][0]

    def split(batches: Iterator[pd.DataFrame], turn: int) -> Iterator[pd.DataFrame]:
        for n, (ids, lengths, words) in enumerate(chunks(batches)):
            # A task that is repeated must name its chunks alike.
            chunk = ((TaskContext.get().partitionId() * PASSES + turn) << 32) + n
            words, contexts, counts, places = distinct(words, lengths, by_document=True)
            at, often = look_up(frequent.keys, pair_keys(words, contexts))
            at, n = at[often], counts[often]
            settled = sums(places[often], n * frequent.score[at], n, n * vocabulary.base(frequent.counts[at]))
            words, contexts, counts, places = (x[~often] for x in (words, contexts, counts, places))
            rows = [{"part": part, "chunk": chunk, "words": pack_sorted(words[at]), "contexts": pack(contexts[at]),
                     "counts": pack(counts[at]), "docs": pack(places[at])}
                    for part, at in by_part(vocabulary.part(words, contexts))]
            yield frame([*rows, {"part": chunk % vocabulary.parts, "chunk": chunk, "ids": ids, "lengths": lengths,
                                 **settled}], ALL)

    def route(rows: pd.DataFrame) -> pd.DataFrame:
        """A chunk's open questions, sorted by where their contexts are known."""
        contexts, counts, places = (np.concatenate([unpack(x, kind) for x in rows[name]]) for name, kind in (
            ("contexts", np.uint64), ("counts", np.int64), ("asked", np.uint32)))
        return frame([{"part": part, "chunk": rows["chunk"].iloc[0], "contexts": pack(contexts[at]),
                       "counts": pack(counts[at]), "docs": pack(places[at])}
                      for part, at in by_part(vocabulary.home(contexts))], TOKENS)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        part = None
        for row in streamed(batches):
            if row.part != part:
                part, weights = row.part, (np.empty(0, np.uint64), np.empty(0))
            if row.chunk < 0:
                weights = unpack_sorted(row.contexts), np.frombuffer(row.log_weight)
            else:
                score = unpack(row.counts, np.int64) * find(*weights, unpack(row.contexts))[0]
                yield {"chunk": row.chunk, **sums(unpack(row.docs, np.uint32), score)}

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        info = rows[rows["ids"].notna()].iloc[0]
        total = np.zeros((3, len(info["ids"])))
        for row in rows[rows["docs"].notna()].itertuples(index=False):
            total[:, unpack(row.docs, np.uint32)] += [
                unpack(x, np.int64) for x in (row.known, row.base, row.score)]
        return pd.DataFrame({"id": info["ids"], "n_tokens": info["lengths"], "n_known": total[0].astype(np.int64),
                             "base_score": total[1] / FRACTION, "score": total[2] / FRACTION - start})

    texts = small_batches(docs).select(F.col(id_col).cast("string").alias("id"), text_or_empty(text_col).alias("text"))
    passes = [score_words(vocabulary, texts.where(F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(PASSES)) == turn)
                          .mapInPandas(partial(split, turn=turn), ALL), model.pairs, model.contexts)
              for turn in range(PASSES)]
    found = reduce(DataFrame.unionByName, passes)
    asked = found.where("asked is not null").select("chunk", "contexts", "counts", "asked").groupBy(
        "chunk").applyInPandas(route, TOKENS)
    weighed = beside_tables(asked, model.contexts.select("part", "contexts", "log_weight")).mapInPandas(
        lambda batches: in_frames(weigh(batches), CHUNK_SUMS), CHUNK_SUMS)
    ready = found.select("ids", "lengths", *frame([], CHUNK_SUMS).columns)
    return (ready.unionByName(weighed, allowMissingColumns=True).groupBy("chunk").applyInPandas(
        add_up, "id string, n_tokens long, n_known long, base_score double, score double")
            .select(F.col("id").cast(docs.schema[id_col].dataType).alias("doc_id"), "n_tokens", "n_known",
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
