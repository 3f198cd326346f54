"""Removal of passages that repeat across documents: whole lines, then runs of words.

Every line of at least ``min_words`` words is hashed without regard to capitals
and white space, the digests are grouped over all documents, and the line stays
in the document with the smallest id.  That finds most repeated text at the
price of one digest per line.

Other passages begin or end inside a line.  They repeat where a window of
``min_words`` words stood earlier, outside the lines that go anyway.  Windows
start at every word, too many to compare all of them over all documents.  Each
window therefore has an anchor, the run of a few words with the smallest hash
inside it.  Equal windows have equal anchors, and only one run in about nine is
an anchor, so first the anchors are compared, and then all windows whose anchor
stands in several documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import join_groups, map_batches, read, stored
from txnrisk.llm.words import WHITE_SPACE, Words, sequence_hashes, shingle_hashes, words_of

#: Fewest words that count as a repeated passage.
MIN_WORDS = 25
#: Words of an anchor.
ANCHOR_WORDS = 8

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class Windows:
    """All runs of ``size`` words inside the texts of a chunk."""

    def __init__(self, words: Words, size: int):
        self.size = size
        self.words = words.hashes(lower=True)
        ends = np.repeat(words.bounds[1:], words.counts)
        #: First word of each window.
        self.first = np.flatnonzero(np.arange(len(ends)) + size <= ends)
        self.hashes = sequence_hashes(self.words, self.first, self.first + size).view(np.int64)
        #: Offsets of the texts' windows.
        self.bounds = np.searchsorted(self.first, words.bounds)
        self.owners = np.repeat(np.arange(len(words.counts)), np.diff(self.bounds))
        self._find_lines(words)

    def _find_lines(self, words: Words) -> None:
        """Digests of the lines with a window or more, and the line around each window."""
        feeds = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.starts)
        opens = np.ones(len(feeds), dtype=bool)
        opens[1:] = (feeds[1:] != feeds[:-1]) | (np.diff(words.owners) > 0)
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(feeds))[:len(starts)]
        long = ends - starts >= self.size
        self.lines = sequence_hashes(self.words, starts[long], ends[long]).view(np.int64)
        #: Offsets of the texts' lines.
        self.line_bounds = np.searchsorted(starts[long], words.bounds)
        number = np.where(long, np.cumsum(long) - 1, -1)[np.cumsum(opens) - 1]
        last = self.first + self.size - 1
        #: Number of the line that holds the whole window, or -1.
        self.line = np.where(np.cumsum(opens)[self.first] == np.cumsum(opens)[last], number[self.first], -1)

    def inside(self, text: int, digests: np.ndarray) -> np.ndarray:
        """Whether each window of a text lies in one of the lines with these digests."""
        low, high = self.line_bounds[text:text + 2]
        chosen = np.append(np.isin(self.lines[low:high], digests), False)
        line = self.line[self.bounds[text]:self.bounds[text + 1]]
        return chosen[np.where(line < 0, high, line) - low]

    def anchors(self) -> np.ndarray:
        """The smallest hash of a few neighbouring words in each window."""
        least, seen = shingle_hashes(self.words, min(ANCHOR_WORDS, self.size)), 1
        wanted = self.size - min(ANCHOR_WORDS, self.size) + 1
        while seen < wanted:
            step = min(seen, wanted - seen)
            least, seen = np.minimum(least[:-step], least[step:]), seen + step
        return least[self.first].view(np.int64)

    def again(self) -> np.ndarray:
        """Whether each window stood earlier in the same text."""
        order = np.lexsort((self.hashes, self.owners))
        out = np.zeros(len(order), dtype=bool)
        out[order[1:]] = ((self.hashes[order][1:] == self.hashes[order][:-1])
                          & (self.owners[order][1:] == self.owners[order][:-1]))
        return out


def _lines_and_anchors(frame: DataFrame, size: int) -> DataFrame:
    """Digests of the long lines, and anchors of all windows, of each (id, text)."""
    schema = T.StructType([frame.schema[0], T.StructField("lines", T.ArrayType(T.LongType())),
                           T.StructField("anchors", T.ArrayType(T.LongType()))])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in words_of(batch.column(1), WHITE_SPACE):
            windows = Windows(words, size)
            anchors = windows.anchors()
            # Neighbours with the same anchor give it once.
            keep = np.ones(len(anchors), dtype=bool)
            keep[1:] = (anchors[1:] != anchors[:-1]) | (windows.owners[1:] != windows.owners[:-1])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(words.first, len(words.counts)), _lists(windows.line_bounds, windows.lines),
                _lists(np.append(0, np.cumsum(keep))[windows.bounds], anchors[keep])], schema.names)
    return map_batches(frame, run, schema)


def _windows_at(frame: DataFrame, size: int) -> DataFrame:
    """The windows of each (id, text, anchors, lines) at the anchors and outside the lines."""
    schema = T.StructType([frame.schema[0], T.StructField("windows", T.ArrayType(T.LongType()))])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in words_of(batch.column(1), WHITE_SPACE):
            n = len(words.counts)
            windows = Windows(words, size)
            anchors, keep = windows.anchors(), np.zeros(len(windows.hashes), dtype=bool)
            for k, (a, b) in enumerate(zip(windows.bounds[:-1], windows.bounds[1:], strict=True)):
                keep[a:b] = np.isin(anchors[a:b], batch.column(2)[words.first + k].values)
                lines = batch.column(3)[words.first + k]
                if lines.is_valid:
                    keep[a:b] &= ~windows.inside(k, lines.values)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(words.first, n),
                _lists(np.append(0, np.cumsum(keep))[windows.bounds], windows.hashes[keep])], schema.names)
    return map_batches(frame, run, schema)


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _in_several(lists: DataFrame, column: str) -> DataFrame:
    """(id, hash, first) of the hashes in a list column that stand under several ids; ``first`` is the smallest."""
    rows = lists.select("id", F.explode(column).alias("hash"))
    shared = (rows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                       F.count("*").alias("places"))
              .where("first <> last").select("hash", "first", "places"))
    return join_groups(rows, stored(shared), ["hash"], "places").select("id", "hash", "first")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             removed_col: str = "removed", min_words: int = MIN_WORDS) -> DataFrame:
    """Cut every passage of at least ``min_words`` words that an earlier document or place holds.

    Words are compared in lower case and without regard to white space.  The
    first copy in the order of ids, then of places in the text, stays.
    ``removed_col`` is added with the character ranges that went, as offsets
    in the original text; texts without such a range stay as they are.  Rows
    that repeat an id count as one document.  Rows with a null id are only
    compared with themselves, and null texts stay null.
    """
    frame = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    lists = stored(_lines_and_anchors(frame, min_words))
    lines = stored(_in_several(lists, "lines").where("id <> first").select("id", "hash").distinct())
    places = (_in_several(lists, "anchors").groupBy("id").agg(F.collect_set("hash").alias("anchors"))
              .join(lines.groupBy("id").agg(F.collect_list("hash").alias("lines")), "id", "left"))
    windows = stored(_windows_at(frame.join(places, "id"), min_words))
    cuts = (_in_several(windows, "windows").where("id <> first").select("id", "hash").union(lines)
            .groupBy(F.col("id").alias("__id")).agg(F.collect_set("hash").alias("__later")))
    names = [c for c in docs.columns if c != removed_col]
    joined = docs.select(*names).join(cuts, F.col(id_col) == F.col("__id"), "left").select(*names, "__later")
    place = names.index(text_col)
    schema = T.StructType([*[docs.schema[c] for c in names], T.StructField(removed_col, SPANS)])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, column = batch.column(place), None
        spans: list[list] = [[] for _ in range(batch.num_rows)]
        for row, text, gone in _cut(texts, batch.column(len(names)), min_words):
            column = texts.to_pylist() if column is None else column
            column[row], spans[row] = text, gone
        columns = [batch.column(k) for k in range(len(names))]
        if column is not None:
            columns[place] = pa.array(column, texts.type)
        yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, pa.list_(pa.struct(
            [("start", pa.int64()), ("end", pa.int64())])))], schema.names)
    return map_batches(joined, run, schema)


def _cut(texts: pa.Array, later: pa.Array, min_words: int) -> Iterator[tuple[int, str, list[dict]]]:
    """(row, new text, removed ranges) of the texts that lose a passage."""
    for words in words_of(texts, WHITE_SPACE):
        windows = Windows(words, min_words)
        gone = windows.again()
        for k, (a, b) in enumerate(zip(windows.bounds[:-1], windows.bounds[1:], strict=True)):
            if later[words.first + k].is_valid:
                own = later[words.first + k].values
                gone[a:b] |= np.isin(windows.hashes[a:b], own) | windows.inside(k, own)
            if not gone[a:b].any():
                continue
            # Windows that overlap or touch are one passage.
            first = windows.first[a:b][gone[a:b]]
            apart = np.flatnonzero(np.diff(first) > min_words)
            runs = [(int(words.starts[x]), int(words.ends[y + min_words - 1])) for x, y in zip(
                first[np.append(0, apart + 1)], first[np.append(apart, len(first) - 1)], strict=True)]
            low, high = int(words.texts[k]), int(words.texts[k + 1])
            keep = np.ones(high - low, dtype=bool)
            for x, y in runs:
                keep[x - low:y - low] = False
            data = words.data[low:high]
            heads = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            yield (words.first + k, data[keep].tobytes().decode("utf-8"),
                   [{"start": int(heads[x - low]), "end": int(heads[y - low])} for x, y in runs])


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated passages, and where they stood."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return (remove_repeated_passages(docs)
            .withColumn("n_removed", F.size("removed").cast("long"))
            .withColumn("changed", F.col("n_removed") > 0))
