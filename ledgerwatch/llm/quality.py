"""A text quality classifier over learned subword embeddings.

A document is the average of the vectors of its features: its words, the
character n-grams inside them, and its pairs of neighbouring words, each hashed
to a row of one table. A softmax layer on that average gives the score. Table
and layer are learned together by stochastic gradient descent in numpy, on a
bounded sample of labelled rows.

The score needs only each feature's share of the softmax input, so the learned
table is folded into one number per row before it is sent to the tasks, and
each worker remembers the sums of the words it has seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.workers import let_go
from ledgerwatch.sources.tables import read_table

BUCKETS = 1 << 18
DIMENSIONS = 12
NGRAMS = (3, 4)
EPOCHS = 8
LEARNING_RATE = 2.0
MAX_LABELLED_PER_CLASS = 1500
THRESHOLD = 0.3
MAX_CACHED_WORDS = 500_000

_TEXT_FEATURE = 0  # every text has it, also an empty one


class Features:
    """Hashed features of texts, with a cache of known words."""

    def __init__(self) -> None:
        self._known: dict[str, np.ndarray] = {}

    def word(self, word: str) -> np.ndarray:
        """Table rows of a word and its character n-grams; the word's own row comes first."""
        framed = f"<{word}>"
        grams = [word, *(framed[i:i + n] for n in NGRAMS for i in range(len(framed) - n + 1))]
        return np.array([zlib.crc32(g.encode("utf-8", "replace")) % (BUCKETS - 1) + 1 for g in grams], np.int64)

    @staticmethod
    def pairs(own_rows: np.ndarray) -> np.ndarray:
        """Table rows of neighbouring words."""
        return (own_rows[:-1] * 1_000_003 + own_rows[1:]) % (BUCKETS - 1) + 1

    def text(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct table rows of a text and their shares of its average."""
        words = (text or "").split()
        rows = [self._known.get(w) for w in words]
        for i, r in enumerate(rows):
            if r is None:
                rows[i] = self._known[words[i]] = self.word(words[i])
        own = np.array([r[0] for r in rows], np.int64)
        found, counts = np.unique(np.concatenate([np.array([_TEXT_FEATURE]), *rows, self.pairs(own)]), return_counts=True)
        return found.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def train(texts: list[str | None], labels: list[int], seed: int = 5) -> np.ndarray:
    """Learn from labelled texts and return each table row's share of the log odds of label 1.

    Without rows of both labels nothing is learned, and every text scores 0.5.
    """
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = np.zeros((2, DIMENSIONS), np.float32)
    if len(set(labels)) == 2:
        features = Features()
        seen = [features.text(t) for t in texts]
        steps, total = 0, EPOCHS * len(seen)
        for _ in range(EPOCHS):
            for k in random.permutation(len(seen)):
                rate = LEARNING_RATE * (1 - steps / total)
                rows, shares = seen[k]
                vectors = table[rows]
                average = shares @ vectors
                scores = softmax @ average
                error = np.exp(scores - scores.max())
                error /= error.sum()
                error[labels[k]] -= 1
                table[rows] = vectors - np.outer(shares, rate * (error @ softmax))
                softmax -= rate * np.outer(error, average)
                steps += 1
    return table @ (softmax[1] - softmax[0])


class Scorer:
    """Scores texts with the folded table."""

    def __init__(self, weights: np.ndarray):
        self._weights, self._features = weights, Features()
        self._place: dict[str, int] = {}
        self._sums = np.zeros((2, MAX_CACHED_WORDS), np.float64)  # of a word's weights; how many they are
        self._own = np.zeros(MAX_CACHED_WORDS, np.int64)

    def _learn(self, words: set[str]) -> None:
        for word in words:
            rows, k = self._features.word(word), len(self._place)
            self._place[word] = k
            self._sums[:, k] = self._weights[rows].sum(), len(rows)
            self._own[k] = rows[0]

    def score(self, text: str | None) -> float:
        words = (text or "").split()
        new = set(words).difference(self._place)
        if len(self._place) + len(new) > MAX_CACHED_WORDS:
            self._place.clear()
            new = set(words)
            if len(new) > MAX_CACHED_WORDS:  # one text with more distinct words than the cache holds
                rows, shares = self._features.text(text)
                self._features = Features()
                return float(1 / (1 + np.exp(-np.clip(shares @ self._weights[rows], -500, 500))))
        self._learn(new)
        places = np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))
        total, count = self._sums[:, places].sum(axis=1)
        pairs = Features.pairs(self._own[places])
        odds = (total + self._weights[pairs].sum() + self._weights[_TEXT_FEATURE]) / (count + len(pairs) + 1)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def held_out(doc_id) -> F.Column:
    """Whether a row is kept for testing: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_LABELLED_PER_CLASS) -> np.ndarray:
    """Learn from the texts of at most ``max_per_class`` rows of each ``quality`` label, held-out rows apart.

    The bound keeps the training set, which one process holds, the same at any
    corpus size. Rows are chosen by a hash of their id. Missing labels and ids
    that occur only in one table are ignored.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = None
    for label in (0, 1):
        rows = usable.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        chosen = rows if chosen is None else chosen.unionByName(rows)
    # At most 2 * max_per_class ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return train([r["text"] for r in rows], [int(r["quality"]) for r in rows])


def scores(batches: Iterator[pa.Array], weights: np.ndarray) -> Iterator[pa.Array]:
    """The probability of label 1 for each text."""
    let_go()
    scorer = Scorer(weights)
    for texts in batches:
        yield pa.array([scorer.score(t) for start in range(0, len(texts), 500)
                        for t in texts.slice(start, 500).to_pylist()], pa.float64())


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Append ``quality_score``, the probability of label 1, to ``docs``, one row per input row.

    Only ``text`` is read for it. Missing and empty texts get the score of a
    text without words.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return scores(batches, weights)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn("quality_score", F.arrow_udf(run, "double")(F.col("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of the ``documents`` table, learning from the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
