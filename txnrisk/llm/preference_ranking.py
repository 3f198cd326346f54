"""Document quality by Bradley-Terry pairwise ranking.

A good document is preferred to a bad one.  The model gives each document a
score so that the logistic function of the difference of two scores is the
chance that the first is preferred; it is fitted on pairs of labelled
documents, whose feature differences are its inputs.  A quantile of the
training scores becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import map_batches, read
from txnrisk.llm.words import WHITE_SPACE, Words, byte_table, words_of

#: Most labelled documents of each class that are fitted on.
SAMPLE_PER_CLASS = 5_000
#: Preference pairs drawn per document of the larger class.
PAIRS_PER_DOCUMENT = 20
#: Score of a document at the threshold.
THRESHOLD = 0.3
#: Words in a block; the worst block of a text is a feature beside the whole text.
BLOCK_WORDS = 50

_KINDS = (
    byte_table((ord("A"), ord("Z"))), byte_table((ord("0"), ord("9"))),
    byte_table(*[(ord(c), ord(c)) for c in "#*$%&<>{}=_~^@/\\"]), byte_table((ord("|"), ord("|"))),
    byte_table((ord("!"), ord("!"))), byte_table(*[(ord(c), ord(c)) for c in ".,;:?"]),
)


def text_features(words: Words) -> np.ndarray:
    """A row of features per text; a text without words has zeros and its own mark."""
    n, counts = len(words.texts) - 1, words.counts
    hashes, owners = words.hashes(lower=True), words.owners
    lengths = words.ends - words.starts
    after = np.zeros(len(hashes), dtype=bool)
    after[1:] = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    keys = np.sort(hashes + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    per_word = [np.diff(np.append(0, np.cumsum(kind[words.data]))[np.stack([words.starts, words.ends])],
                        axis=0)[0] for kind in _KINDS]
    per_word += [after * lengths]
    blocks = (np.arange(len(hashes)) - words.bounds[:-1][owners]) // BLOCK_WORDS
    heads = np.flatnonzero(np.append(True, (blocks[1:] != blocks[:-1]) | (owners[1:] != owners[:-1]))
                           [:len(blocks)])
    some = np.flatnonzero(counts)
    out = np.zeros((n, 3 + 2 * len(per_word)))
    out[:, 0] = np.log1p(counts)
    out[counts == 0, 1] = 1.0
    if len(some):
        starts = words.bounds[:-1][some]
        letters = np.add.reduceat(lengths, starts)
        in_block = np.add.reduceat(lengths, heads)
        first_block = np.searchsorted(heads, starts)
        out[some, 2] = letters / counts[some] / 10.0
        for k, values in enumerate(per_word):
            out[some, 3 + 2 * k] = np.add.reduceat(values, starts) / letters
            worst = np.maximum.reduceat(np.add.reduceat(values, heads) / in_block, first_block)
            out[some, 4 + 2 * k] = worst
    # Large shares matter by their order, not by their size.
    out[:, 3:] = np.sqrt(out[:, 3:])
    fresh = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    distinct = np.bincount(owners, minlength=n) if fresh.all() else _distinct(hashes, owners, n)
    return np.column_stack([out, distinct / np.maximum(counts, 1)])


def _distinct(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((hashes, owners))
    new = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (owners[order][1:] != owners[order][:-1]))
    return np.bincount(owners[order][new[:len(order)]], minlength=n)


class Ranking(NamedTuple):
    """Feature weights and the score at the threshold."""

    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; the threshold lies at ``THRESHOLD``."""
        shift = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(features @ self.weights - self.threshold + shift, -500, 500)))


def fit_ranking(features: np.ndarray, good: np.ndarray, seed: int = 7, rounds: int = 30) -> Ranking:
    """Fit the weights on pairs of a good and a bad document, by Newton's method.

    The threshold is the quantile of the scores that parts good from bad
    documents best, counting both classes alike.  Without documents of both
    classes all weights are 0 and every document passes.
    """
    better, worse = features[good], features[~good]
    weights = np.zeros(features.shape[1])
    if not len(better) or not len(worse):
        return Ranking(weights, -1.0)
    draw = np.random.default_rng(seed)
    n = PAIRS_PER_DOCUMENT * max(len(better), len(worse))
    gaps = better[draw.integers(0, len(better), n)] - worse[draw.integers(0, len(worse), n)]
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ (1 - chance) / n - 1e-4 * weights
        bend = (gaps * (chance * (1 - chance))[:, None]).T @ gaps / n + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights + step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    scores = features @ weights
    cuts = np.quantile(scores, np.linspace(0, 1, 1001))
    low, high = np.sort(scores[~good]), np.sort(scores[good])
    value = (np.searchsorted(low, cuts) / len(low)) - (np.searchsorted(high, cuts) / len(high))
    best = np.flatnonzero(value >= value.max() - 1e-12)
    return Ranking(weights, float(cuts[best[len(best) // 2]]))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> Ranking:
    """Fit a ranking on at most ``per_class`` labelled documents of each class.

    The documents are those whose ids have the smallest hashes.  Documents
    whose id (as text) has a CRC-32 divisible by 5 are held out.  Rows with a
    null id or label are ignored.
    """
    labels = (labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
              .where(F.col("__id").isNotNull() & F.col("__label").isin(0, 1) & ~held_out("__id")))
    order = [F.xxhash64("__id"), F.col("__id")]
    sample = (labels.where("__label = 0").orderBy(*order).limit(per_class)
              .union(labels.where("__label = 1").orderBy(*order).limit(per_class)))
    # At most 2 * per_class rows of an id and a label.
    chosen = docs.select(id_col, text_col).join(F.broadcast(sample), F.col(id_col) == F.col("__id"))
    rows = _with_features(chosen.select("__label", text_col), text_col).collect()
    if not rows:
        return Ranking(np.zeros(_N_FEATURES), -1.0)
    rows.sort(key=lambda r: (r["__label"], r["features"]))
    return fit_ranking(np.array([r["features"] for r in rows]),
                       np.array([r["__label"] == 1 for r in rows]))


_N_FEATURES = 4 + 2 * (len(_KINDS) + 1)


def held_out(id_col: str):
    """Whether a document's labels are kept for testing."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def _with_features(frame: DataFrame, text_col: str) -> DataFrame:
    schema = T.StructType([frame.schema[0], T.StructField("features", T.ArrayType(T.DoubleType()))])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in words_of(batch.column(1), WHITE_SPACE):
            table = text_features(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, len(table)),
                 pa.array(list(table), pa.list_(pa.float64()))], schema.names)
    return map_batches(frame, run, schema)


def with_quality(docs: DataFrame, ranking: Ranking, text_col: str = "text",
                 score_col: str = "score") -> DataFrame:
    """Add the score of each whole text.  Null and empty texts are scored as texts without words."""
    names = [c for c in docs.columns if c != score_col]
    place = names.index(text_col)
    schema = T.StructType([*[docs.schema[c] for c in names], T.StructField(score_col, T.DoubleType())])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = [ranking.scores(text_features(words)) for words in words_of(batch.column(place), WHITE_SPACE)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(parts))], schema.names)
    return map_batches(docs.select(*names), run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ranking = learn_quality(docs, read(spark, data_dir, "labels"))
    return with_quality(docs, ranking).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the ranking learnt from ``labels`` accepts."""
    scored = with_quality(docs, learn_quality(docs, labels), score_col="__score")
    return scored.where(F.col("__score") >= THRESHOLD).select(*docs.columns)
