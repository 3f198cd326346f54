"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments, each built by one task from a run of whole
documents.  A segment lists its terms and, for each, the places where it
stands.  A passage is found by starting from the places of its rarest term,
shifted to where the passage would begin, and keeping those that the shifted
places of the next rarer terms confirm.  A segment answers for its own
documents, so searching moves no postings between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import content_key, read, stored
from txnrisk.llm.words import NOT_ALPHANUMERIC, shingle_hashes, words_of

#: Bytes of text in a segment; a longer document has a segment of its own.
SEGMENT_BYTES = 2 << 20
#: Passages sent to the index at once.  Longer lists are searched in blocks.
BLOCK_PASSAGES = 100_000

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index the words of whole texts: a row per segment.

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased.  ``terms`` holds the sorted 64-bit hashes of the segment's
    words, ``ends`` where the places of each end in ``places``, and ``texts``
    the number of the first word of each document (and the total).  Documents
    keep their place in ``ids``, so null and repeated ids need no rule; null
    and empty texts have no words.
    """
    frame = docs.select(id_col, F.col(text_col).cast("string"))
    schema = T.StructType([
        T.StructField("segment", T.LongType()),
        T.StructField("ids", T.ArrayType(frame.schema[0].dataType)),
        T.StructField("texts", T.BinaryType()), T.StructField("terms", T.BinaryType()),
        T.StructField("ends", T.BinaryType()), T.StructField("places", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for words in words_of(batch.column(1), NOT_ALPHANUMERIC, SEGMENT_BYTES):
                hashes = words.hashes(lower=True)
                places = np.argsort(hashes, kind="stable").astype(np.int32)
                hashes = hashes[places]
                last = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True)[:len(hashes)])
                # Distances between a term's places are small numbers, which compress.
                steps = np.diff(places, prepend=np.int32(0))
                heads = last[:-1] + 1
                steps[heads] = places[heads]
                n = len(words.texts) - 1
                ids = batch.column(0).slice(words.first, n)
                columns = [pa.array([segment]),
                           pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), ids)]
                columns += [pa.array([part.tobytes()], pa.binary()) for part in (
                    words.bounds.astype(np.int32), hashes[last], (last + 1).astype(np.int32), steps)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                segment += 1
    return frame.mapInArrow(run, schema)


class Segment:
    """One row of the index, ready to be searched."""

    def __init__(self, texts: bytes, terms: bytes, ends: bytes, places: bytes):
        self.texts = np.frombuffer(texts, dtype=np.int32)
        self.terms = np.frombuffer(terms, dtype=np.uint64)
        self.ends = np.append(0, np.frombuffer(ends, dtype=np.int32))
        self.steps = np.frombuffer(places, dtype=np.int32)
        self.opened: dict[int, np.ndarray] = {}

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The segment's number of each term, -1 for terms it lacks."""
        if not len(self.terms):
            return np.full(hashes.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def places(self, term: int, gap: int) -> np.ndarray:
        """Where a term stands; ``gap`` free places keep the documents apart."""
        if term not in self.opened:
            own = np.cumsum(self.steps[self.ends[term]:self.ends[term + 1]], dtype=np.int64)
            self.opened[term] = own + gap * (np.searchsorted(self.texts, own, "right") - 1)
        return self.opened[term]

    def starts(self, terms: np.ndarray, slop: int, gap: int) -> np.ndarray:
        """Places where the passage begins, each of its terms at most ``slop`` words off."""
        rarest = np.argsort(self.ends[terms + 1] - self.ends[terms], kind="stable")
        found = self.places(int(terms[rarest[0]]), gap) - rarest[0]
        for k in rarest[1:]:
            if not len(found):
                break
            there = self.places(int(terms[k]), gap) - k
            after = np.searchsorted(there, found - slop)
            near = after < len(there)
            near[near] = there[after[near]] <= found[near] + slop
            found = found[near]
        return found


class Passages(NamedTuple):
    """Passages of one length and the items that hold them."""

    terms: np.ndarray         # a row of term hashes per passage
    items: list[list[int]]    # numbers of the items that hold each


def passages_of(texts: pa.Array, size: int) -> list[Passages]:
    """All runs of ``size`` words of the texts; a shorter text is one passage."""
    by_length: dict[int, dict[bytes, list[int]]] = {}
    for words in words_of(texts, NOT_ALPHANUMERIC):
        hashes = words.hashes(lower=True)
        for k, (low, high) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
            length = min(size, int(high - low))
            for start in range(low, high - length + 1 if length else low):
                own = by_length.setdefault(length, {}).setdefault(
                    hashes[start:start + length].tobytes(), [])
                if own[-1:] != [words.first + k]:
                    own.append(words.first + k)
    return [Passages(np.frombuffer(b"".join(found), dtype=np.uint64).reshape(-1, length),
                     list(found.values())) for length, found in by_length.items()]


def _search(segment: Segment, blocks: list[Passages], slop: int) -> list[tuple[int, int, int, list[int]]]:
    """(document, first word, end word, items) of every match in a segment."""
    out = []
    gap = slop + 1 + max((b.terms.shape[1] for b in blocks), default=0)
    for block in blocks:
        numbers = segment.term_numbers(block.terms)
        size = block.terms.shape[1]
        for k in np.flatnonzero((numbers >= 0).all(axis=1)):
            found = segment.starts(numbers[k], slop, gap)
            # Undo the gaps: the document is the last one whose first place isn't behind.
            spread = segment.texts[:-1] + gap * np.arange(len(segment.texts) - 1)
            owner = np.searchsorted(spread, found + slop, "right") - 1
            start = np.maximum(found - gap * owner, segment.texts[owner])
            end = np.minimum(found - gap * owner + size, segment.texts[owner + 1])
            out += [(int(d), int(a - segment.texts[d]), int(e - segment.texts[d]), block.items[k])
                    for d, a, e in zip(owner, start, end, strict=True)]
    return out


def find_passages(index: DataFrame, items: DataFrame, item_col: str = "item_id",
                  text_col: str = "text", size: int = 10, slop: int = 0) -> DataFrame:
    """Look up every run of ``size`` words of the items in the index.

    Returns a row per indexed document: its id, ``n_words``, ``spans`` (word
    ranges of the matches, sorted) and ``items`` (distinct ids of the items
    matched, sorted as strings).  With ``slop`` 0 a match is the exact
    phrase; with a larger one it is a proximity match, in which every word may
    stand up to ``slop`` words off its place beside the passage's rarest word.
    Items without words match nothing, and neither do items with a null id.
    The items are read in blocks of bounded size, each of which searches the
    index once.
    """
    rows = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("string"), text_col)
    results = [_find_block(index, names, blocks, slop) for names, blocks in _blocks(rows, size)]
    if len(results) == 1:
        found = results[0]
    else:
        found = results[0]
        for more in results[1:]:
            found = found.union(more)
        id_col = found.columns[2]
        found = (found.groupBy("segment", "place")
                 .agg(F.first(id_col).alias(id_col), F.first("n_words").alias("n_words"),
                      F.flatten(F.collect_list("spans")).alias("spans"),
                      F.flatten(F.collect_list("items")).alias("items")))
    return (found.withColumn("spans", F.array_sort(F.array_distinct("spans")))
            .withColumn("items", F.array_sort(F.array_distinct("items"))).drop("segment", "place"))


def _blocks(rows: DataFrame, size: int) -> Iterator[tuple[list[str], list[Passages]]]:
    """Item names and passages, a bounded number at a time; one empty block if there are none."""
    names: list[str] = []
    texts: list[str | None] = []
    weight = sent = 0
    for name, text in rows.toLocalIterator():
        names.append(name)
        texts.append(text)
        weight += 1 + len(text or "") // 4
        if weight >= BLOCK_PASSAGES:
            yield names, passages_of(pa.array(texts, pa.string()), size)
            names, texts, weight, sent = [], [], 0, sent + 1
    if names or not sent:
        yield names, passages_of(pa.array(texts, pa.string()), size)


def _find_block(index: DataFrame, names: list[str], blocks: list[Passages], slop: int) -> DataFrame:
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("place", T.IntegerType()),
        T.StructField("doc_id", index.schema["ids"].dataType.elementType),
        T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
        T.StructField("items", T.ArrayType(T.StringType()))])
    sent = index.sparkSession.sparkContext.broadcast((names, blocks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, blocks = sent.value
        for batch in batches:
            for row in range(batch.num_rows):
                parts = [batch.column(k)[row] for k in range(batch.num_columns)]
                segment = Segment(*[memoryview(p.as_buffer()) for p in parts[2:]])
                n = len(segment.texts) - 1
                spans: list[list] = [[] for _ in range(n)]
                items: list[set] = [set() for _ in range(n)]
                for doc, start, end, own in _search(segment, blocks, slop):
                    spans[doc].append({"start": start, "end": end})
                    items[doc].update(own)
                yield pa.RecordBatch.from_arrays([
                    pa.array([parts[0].as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()),
                    parts[1].values, pa.array(np.diff(segment.texts).astype(np.int64)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([[names[i] for i in own] for own in items], pa.list_(pa.string()))],
                    schema.names)
    return index.mapInArrow(run, schema)


def covered_words(spans: str = "spans"):
    """Number of words inside any of the sorted spans."""
    start = F.struct(F.lit(0).alias("seen"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["seen"], s["end"]).alias("seen"),
        (acc["total"] + F.greatest(s["end"] - F.greatest(acc["seen"], s["start"]), F.lit(0))).alias("total"),
    ), lambda acc: acc["total"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    index = stored(build_index(read(spark, data_dir, "documents")))
    found = find_passages(index, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", covered_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")


def without_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                               text_col: str = "text", size: int = 10) -> DataFrame:
    """The documents in which no run of ``size`` words of a benchmark item occurs."""
    keyed = docs.withColumn("__key", content_key(id_col, text_col))
    found = find_passages(stored(build_index(keyed, "__key", text_col)), items, size=size)
    hit = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(hit, "__key", "left_anti").drop("__key")
