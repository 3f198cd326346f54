"""Document scores from a masked language model with a two-sided window.

A small network sees the words around a gap, two on each side, and predicts
the class of the missing word.  A document's score is the sum of the log
probabilities of all its words, each predicted with that word left out.

Frequent words have a class of their own; the others share classes by hash,
within which a word is as likely as its share of the class in all documents.
Their counts form a table with a row per distinct word, which is joined to the
distinct words of blocks of texts.  Every task trains on its own documents and the
weights are averaged on Spark, so training predicts every word of the corpus
once and no task or driver holds more than one model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import map_batches, read, stored
from txnrisk.llm.words import WHITE_SPACE, words_of

#: Class 0 stands for places outside the text, then come the frequent words, then shared classes.
CLASSES = 256
FREQUENT = 191
SHARED = CLASSES - 1 - FREQUENT
WINDOW = (-2, -1, 1, 2)
HIDDEN = 16
#: Each round leaves out one word in so many for training, so that together they leave out all.
ROUNDS = 2
BATCH = 2048
STEP = 0.05
#: Bytes of text in a block, whose distinct words look up their shares together.
BLOCK_BYTES = 4 << 20


class Classes(NamedTuple):
    frequent: np.ndarray    # sorted hashes of the words with their own class
    order: np.ndarray       # their classes
    logs: np.ndarray        # log of all occurrences of words in each class; 0 for a word of its own

    def of(self, hashes: np.ndarray) -> np.ndarray:
        out = (hashes % np.uint64(SHARED)).astype(np.int64) + 1 + FREQUENT
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            out = np.where(self.frequent[at] == hashes, self.order[at], out)
        return out.astype(np.uint8)


def word_classes(docs: DataFrame, text_col: str = "text") -> tuple[Classes, DataFrame]:
    """Count all words of all texts and give the most frequent ones a class of their own.

    The table holds the hashes (``word``) and numbers of occurrences (``n``) of
    the other words.  Their log, less that of their class, is the log of the
    word's share of the class.
    """
    schema = T.StructType([T.StructField("word", T.LongType()), T.StructField("n", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0), WHITE_SPACE, 2 << 20):
                kinds, counts = np.unique(words.hashes(lower=True), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(counts)],
                                                 schema.names)
    counts = stored(docs.select(F.col(text_col).cast("string")).mapInArrow(run, schema)
                    .groupBy("word").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64)
    # Unsigned remainder of the 64-bit hash, as in Classes.of.
    high, low = F.shiftrightunsigned("word", 32), F.col("word").bitwiseAND(0xFFFFFFFF)
    shared = ((high % SHARED) * (2 ** 32 % SHARED) + low % SHARED) % SHARED
    others = counts.where(~F.col("word").isin([r["word"] for r in top])).withColumn("k", shared)
    logs = np.zeros(CLASSES)
    for row in others.groupBy("k").agg(F.sum("n").alias("total")).collect():
        logs[row["k"] + 1 + FREQUENT] = np.log(row["total"])
    order = np.argsort(frequent)
    return Classes(frequent[order], order + 1, logs), others.select("word", "n")


def _as_blocks(docs: DataFrame, classes: Classes, text_col: str) -> DataFrame:
    """A row per block of whole texts.

    ``rows`` holds the other columns and ``n_words`` of its texts, ``classes``
    one byte per word, all texts end to end.  ``words`` are the distinct words
    in shared classes, and ``places`` says which of them each text holds.
    """
    others = [c for c in docs.columns if c != text_col]
    frame = docs.select(*others, F.col(text_col).cast("string"))
    schema = T.StructType([
        T.StructField("block", T.LongType()),
        T.StructField("rows", T.ArrayType(T.StructType(
            [*frame.schema.fields[:-1], T.StructField("n_words", T.LongType())]))),
        T.StructField("classes", T.BinaryType()), T.StructField("places", T.BinaryType()),
        T.StructField("words", T.ArrayType(T.LongType()))])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in words_of(batch.column(len(others)), WHITE_SPACE, BLOCK_BYTES):
            hashes = words.hashes(lower=True)
            own = classes.of(hashes)
            rare = own > FREQUENT
            kinds, places = np.unique(hashes[rare], return_inverse=True)
            n = len(words.counts)
            rows = pa.StructArray.from_arrays(
                [*(batch.column(k).slice(words.first, n) for k in range(len(others))),
                 pa.array(words.counts.astype(np.int64))],
                fields=[*(batch.schema.field(k) for k in range(len(others))), pa.field("n_words", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), _one_list(rows), pa.array([own.tobytes()]),
                 pa.array([_packed(words.owners[rare] * len(kinds) + places)]), _one_list(pa.array(kinds.view(np.int64)))], schema.names)
    return map_batches(frame, run, schema)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers without their order, as the bytes of their distances; compresses well."""
    steps = np.diff(np.sort(numbers), prepend=0).astype(np.uint64)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(np.int64)
    return np.cumsum(steps)


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _padded(classes: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of a block with two free places around each text; places of words; their places in the text."""
    gap = max(WINDOW)
    text = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(text)) + gap * (text + 1)
    data = np.zeros(len(text) + gap * (len(lengths) + 1), dtype=np.uint8)
    data[at] = np.frombuffer(classes, dtype=np.uint8)
    return data, at, np.arange(len(text)) - (np.cumsum(lengths) - lengths)[text]


class WindowNetwork:
    """Embeddings per window place, a hidden layer and a softmax over word classes."""

    SHAPES = ((len(WINDOW), CLASSES, HIDDEN), (HIDDEN, CLASSES), (CLASSES,))

    def __init__(self, flat: np.ndarray | None = None, seed: int = 3):
        sizes = [int(np.prod(s)) for s in self.SHAPES]
        if flat is None:
            flat = np.random.default_rng(seed).normal(0, 0.1, sum(sizes))
            flat[-CLASSES:] = 0
        self.flat = np.array(flat, dtype=np.float32)
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])
        self.embed, self.out, self.bias = (p.reshape(s) for p, s in zip(parts, self.SHAPES, strict=True))
        self.memory = [np.full(s, 1e-3, dtype=np.float32) for s in self.SHAPES]

    def _forward(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(sum(self.embed[k][data[at + step]] for k, step in enumerate(WINDOW)))
        scores = hidden @ self.out
        scores += self.bias
        scores[:, 0] = -1e9
        # No hidden value exceeds 1, which bounds the scores; only large ones could overflow in exp().
        if (np.abs(self.out).sum(axis=0) + np.abs(self.bias)).max() > 80:
            scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores

    def log_probabilities(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log probability of the class at each place, given its neighbours."""
        _, scores = self._forward(data, at)
        own = scores[np.arange(len(at)), data[at]]
        return own - np.log(np.exp(scores, out=scores).sum(axis=1))

    def train(self, data: np.ndarray, at: np.ndarray) -> None:
        """One step of AdaGrad on the words at the given places."""
        hidden, scores = self._forward(data, at)
        np.exp(scores, out=scores)
        scores *= 1 / (len(at) * scores.sum(axis=1, keepdims=True))
        scores[np.arange(len(at)), data[at]] -= np.float32(1 / len(at))
        back = (scores @ self.out.T) * (1 - hidden * hidden)
        embed = np.zeros_like(self.embed)
        for k, step in enumerate(WINDOW):
            seen = data[at + step]
            order = np.argsort(seen, kind="stable")
            heads = np.flatnonzero(np.diff(seen[order], prepend=-1))
            embed[k][seen[order][heads]] = np.add.reduceat(back.take(order, axis=0), heads, axis=0)
        for part, memory, slope in zip((self.embed, self.out, self.bias), self.memory,
                                       (embed, hidden.T @ scores, scores.sum(axis=0)), strict=True):
            memory += slope * slope
            part -= STEP * slope / np.sqrt(memory)


def train_network(blocks: DataFrame) -> WindowNetwork:
    """Train on all texts of the blocks: the rounds together leave out every word once.

    Each task continues from the common weights on its own texts; the new
    common weights are the mean over tasks, weighted by the words trained on.
    """
    network = WindowNetwork()
    schema = T.StructType([T.StructField("values", T.ArrayType(T.FloatType())),
                           T.StructField("n", T.LongType())])
    for turn in range(ROUNDS):
        start = network.flat

        def run(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            own, n = WindowNetwork(start), 0
            for batch in batches:
                for classes, lengths in zip(*batch.columns, strict=True):
                    data, at, place = _padded(classes.as_py(), lengths.values.to_numpy())
                    at = at[place % ROUNDS == turn]
                    for low in range(0, len(at), BATCH):
                        own.train(data, at[low:low + BATCH])
                    n += len(at)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([own.flat], pa.list_(pa.float32())),
                                                  pa.array([n])], schema.names)
        mean = (blocks.select("classes", "rows.n_words").mapInArrow(run, schema)
                .select("n", F.posexplode("values").alias("k", "value")).groupBy("k")
                .agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value")).collect())
        if mean:
            flat = np.zeros(len(start))
            flat[[r["k"] for r in mean]] = [r["value"] for r in mean]
            network = WindowNetwork(flat)
    return network


def masked_scores(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_words``, ``log_likelihood`` (natural log) and ``per_word``.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Null
    and empty texts have 0 words, a likelihood of 0 and a null ``per_word``.
    Repeated rows are trained on as often as they occur and scored alike.
    The last digits depend on how the rows are dealt over tasks.
    """
    classes, counts = word_classes(docs, text_col)
    blocks = stored(_as_blocks(docs.drop("n_words", "log_likelihood", "per_word"), classes, text_col))
    weights = train_network(blocks).flat
    fields = blocks.schema["rows"].dataType.elementType.fields
    likelihood = T.StructField("log_likelihood", T.DoubleType())
    rows_type = T.ArrayType(T.StructType([*fields, likelihood]))
    judged = T.StructType([blocks.schema["block"], T.StructField("rows", rows_type), blocks.schema["places"],
                           T.StructField("n_kinds", T.LongType())])

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(weights)
        for k, (rows, kinds) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
            columns = rows.values.flatten()
            data, at, _ = _padded(kinds.as_py(), columns[-1].to_numpy())
            logs = np.concatenate([np.zeros(0), *(
                network.log_probabilities(data, at[low:low + BATCH]) for low in range(0, len(at), BATCH))])
            sums = _sums(logs - classes.logs[data[at]], columns[-1].to_numpy())
            structs = pa.StructArray.from_arrays(
                [*columns, pa.array(sums)], fields=[*rows.type.value_type, pa.field("log_likelihood", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), _one_list(structs), batch.column(3).slice(k, 1),
                                              batch.column(4).slice(k, 1)], judged.names)

    def add_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, places, n_kinds, found in zip(*batch.columns, strict=True):
            columns = rows.values.flatten()
            total = columns[-1].to_numpy()
            if found.is_valid:
                k, n = (c.to_numpy() for c in found.values.flatten())
                logs = np.zeros(n_kinds.as_py())
                logs[k] = np.log(n)
                text, kind = np.divmod(_unpacked(places.as_py()), len(logs))
                total = total + np.bincount(text, logs[kind], len(total))
            yield pa.RecordBatch.from_arrays([*columns[:-1], pa.array(total)], schema.names)

    # One sum per text and its distinct words meet the counts, not the class of every word.
    # A word that occurs once adds log 1 = 0 and needs no row.
    found = (blocks.select("block", F.posexplode("words").alias("k", "word")).join(counts.where("n > 1"), "word")
             .groupBy("block").agg(F.collect_list(F.struct("k", "n")).alias("found")))
    scored = map_batches(blocks.select("block", "rows", "classes", "places", F.size("words").cast("long")), predict, judged)
    schema = T.StructType([*fields, likelihood])
    frame = scored.join(found, "block", "left").drop("block")
    return (map_batches(frame, add_counts, schema)
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the first ``counts[0]`` values, the next ``counts[1]`` and so on."""
    totals = np.append(0.0, np.cumsum(values, dtype=np.float64))
    return np.diff(totals[np.append(0, np.cumsum(counts))])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document."""
    return masked_scores(read(spark, data_dir, "documents").select("doc_id", "text"))
