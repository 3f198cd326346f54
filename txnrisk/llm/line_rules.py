"""Quality rules with cross-document line frequency.

Lines that very many documents of one host share are page furniture.  Each
line is reduced to a hash of its lower-cased words, documents are counted per
host and hash, and lines in too large a share of the host are removed.  Documents that keep too
little of their text are rejected, and so are documents that fail the rules
on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import content_key, join_groups, map_batches, read, stored
from txnrisk.llm.words import WHITE_SPACE, Words, byte_table, sequence_hashes, shingle_hashes, span_hashes, words_of

#: A line may stand in this share of a host's documents, and in so many of them in any case.
MAX_DOCUMENTS_PERCENT = 10
FREE_DOCUMENTS = 5
#: A document must keep this share of its words.
KEEP_PERCENT = 30
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = byte_table(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_OWNER = np.uint64(0x9E3779B97F4A7C15)


class Lines:
    """Lines of a chunk of texts that hold at least one word."""

    def __init__(self, words: Words):
        breaks = np.flatnonzero(words.data == 10) + 1
        starts = np.union1d(breaks, words.texts[:-1])
        starts = starts[starts < len(words.data)]
        first = np.searchsorted(words.starts, np.append(starts, len(words.data)))
        some = np.flatnonzero(first[1:] > first[:-1])
        self.starts = starts[some]
        ends = np.append(starts[1:], len(words.data))[some]
        # Without the line feed itself, so that a text's last line equals an earlier one.
        self.ends = ends - (words.data[ends - 1] == 10)
        self.first, self.last = first[:-1][some], first[1:][some]
        self.owners = np.searchsorted(words.texts, self.starts, "right") - 1
        self.hashes = sequence_hashes(words.hashes(lower=True), self.first, self.last)

    @property
    def n_words(self) -> np.ndarray:
        return self.last - self.first


def _repeats(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another, and which an earlier one, of the same text."""
    keys = hashes + owners.astype(np.uint64) * _OWNER
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_other, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    any_other[order[1:]] = earlier[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, earlier


def _counts(words: Words, lines: Lines) -> list[np.ndarray]:
    n = len(words.texts) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[words.texts])
    heads = (words.data & 0xC0) != 0x80
    hashes, owners = words.hashes(), words.owners
    windows = shingle_hashes(hashes, 3)
    whole = np.flatnonzero(owners[:len(windows)] == owners[2:]) if len(windows) else np.zeros(0, int)
    found = whole[_repeats(windows[whole], owners[whole])[0]]
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[found + k] = True
    copies = _repeats(span_hashes(words.data, lines.starts, lines.ends), lines.owners)[1]
    return [words.counts, per_text(heads & ~WHITE_SPACE[words.data]), per_text(_SYMBOLS[words.data]),
            np.bincount(lines.owners[copies], minlength=n), np.bincount(owners[covered], minlength=n)]


def _profile(docs: DataFrame, columns: Sequence[str], host_col: str, text_col: str) -> DataFrame:
    """A row per document: the columns, host, rule counts, and its distinct lines with their words."""
    frame = docs.select(*columns, F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("__host"),
                        F.col(text_col).cast("string").alias("__text"))
    schema = T.StructType([*frame.schema.fields[:-1], T.StructField("__row", T.LongType()),
                           *[T.StructField(c, T.LongType()) for c in _COUNTS],
                           T.StructField("__lines", T.ArrayType(T.LongType())),
                           T.StructField("__sizes", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            last = batch.num_columns - 1
            for words in words_of(batch.column(last), WHITE_SPACE):
                n = len(words.texts) - 1
                lines = Lines(words)
                order = np.lexsort((lines.hashes, lines.owners))
                hashes, owners = lines.hashes[order], lines.owners[order]
                new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1])
                                               | (owners[1:] != owners[:-1]))[:len(order)])
                sizes = np.add.reduceat(lines.n_words[order], new) if len(new) else new
                bounds = np.searchsorted(owners[new], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).slice(words.first, n) for k in range(last)],
                     pa.array(np.arange(row, row + n)),
                     *[pa.array(c.astype(np.int64)) for c in _counts(words, lines)],
                     pa.ListArray.from_arrays(bounds, hashes[new].view(np.int64)),
                     pa.ListArray.from_arrays(bounds, sizes.astype(np.int64))], schema.names)
                row += n
    return frame.mapInArrow(run, schema)


def line_rules(docs: DataFrame, columns: Sequence[str] = ("doc_id",), host_col: str = "source",
               text_col: str = "text", max_percent: int = MAX_DOCUMENTS_PERCENT,
               free_documents: int = FREE_DOCUMENTS, keep_percent: int = KEEP_PERCENT) -> DataFrame:
    """Judge every document by the rules and by how much of it is shared lines.

    Returns the named columns with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``removed_words``,
    ``removed`` (hashes of the lines above the limit) and ``kept``.  A line is
    above it in more than ``max_percent`` percent of its host's documents and in
    more than ``free_documents`` of them; it counts once per document.  Null texts have no words and fail; a null host
    is a host of its own; repeated rows count as documents of their own.
    """
    profile = stored(_profile(docs, columns, host_col, text_col))
    lines = profile.select("__host", "__row", F.explode(F.arrays_zip("__lines", "__sizes")).alias("l"))
    lines = lines.select("__host", "__row", F.col("l.__lines").alias("line"),
                         F.col("l.__sizes").alias("size"))
    hosts = stored(profile.groupBy("__host").agg(F.count("*").alias("of")))
    counted = stored(lines.groupBy("__host", "line").agg(F.count("*").alias("documents"))
                     .where(F.col("documents") > free_documents))
    frequent = (join_groups(counted, hosts, ["__host"], "of")
                .where(100 * F.col("documents") > max_percent * F.col("of")).select("__host", "line"))
    lost = (lines.join(frequent, ["__host", "line"]).groupBy("__row")
            .agg(F.sum("size").alias("removed_words"), F.collect_list("line").alias("removed")))
    judged = (profile.drop("__lines", "__sizes", "__host").join(lost, "__row", "left").drop("__row")
              .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
              .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))
    left = 100 * (F.col("n_words") - F.col("removed_words"))
    return judged.withColumn("kept", ~F.col("base_failed") & (left >= keep_percent * F.col("n_words")))


def without_shared_lines(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source",
                         text_col: str = "text", max_percent: int = MAX_DOCUMENTS_PERCENT,
                         free_documents: int = FREE_DOCUMENTS) -> DataFrame:
    """The documents that are kept, their texts without the lines above the limit."""
    keyed = docs.withColumn("__key", content_key(id_col, host_col, text_col))
    verdicts = (line_rules(keyed, ["__key"], host_col, text_col, max_percent, free_documents)
                .where("kept").groupBy("__key").agg(F.first("removed").alias("__removed")))
    names = docs.columns
    frame = keyed.join(verdicts, "__key").select(*names, "__removed")
    place = names.index(text_col)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch.column(place).to_pylist()
        removed = batch.column(batch.num_columns - 1)
        for words in words_of(batch.column(place), WHITE_SPACE):
            lines = Lines(words)
            for k in np.unique(lines.owners):
                gone = removed[words.first + int(k)].as_py()
                if gone:
                    own = lines.owners == k
                    cut = np.isin(lines.hashes[own].view(np.int64), gone)
                    texts[words.first + k] = _without(
                        words.data[:words.texts[k + 1]], int(words.texts[k]),
                        lines.starts[own][cut], lines.ends[own][cut])
        columns = [batch.column(k) for k in range(batch.num_columns - 1)]
        columns[place] = pa.array(texts, columns[place].type)
        yield pa.RecordBatch.from_arrays(columns, names)
    return map_batches(frame, run, docs.schema)


def _without(data: np.ndarray, start: int, lows: np.ndarray, highs: np.ndarray) -> str:
    """The text from ``start`` on without the given lines and their line feeds."""
    keep = np.ones(len(data) + 1, dtype=bool)
    keep[:start] = False
    for low, high in zip(lows, highs, strict=True):
        keep[low:high + 1] = False
    return data[keep[:-1]].tobytes().decode("utf-8")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return line_rules(read(spark, data_dir, "documents")).select(
        "doc_id", *_COUNTS, "base_failed", "kept", "removed_words")
