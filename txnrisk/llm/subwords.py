"""SentencePiece encoding and decoding in vectorised merge rounds.

The distinct pre-tokens of a few megabytes of text lie in one flat array of
symbols.  In every round each of them merges its best-ranked pair of
neighbours, at all places at once from left to right; pre-tokens without a
pair left are put aside, and the rounds end when none remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.pieces import BLANK, PreTokens, SpellingCache, model_bytes, pre_tokens, vocabulary
from txnrisk.llm.tables import map_batches, read
from txnrisk.llm.words import ranges

_NO_PAIR = np.iinfo(np.int64).max
_SLOTS = 1 << 22
#: Ids decoded at once; a longer list is decoded whole, on its own.
DECODED_IDS = 1 << 19


class MergeTable:
    """Which neighbouring pieces join to which piece, and in which order."""

    def __init__(self, model: bytes):
        known = vocabulary(model)
        self.size = len(known.pieces)
        self.first_byte = known.first_byte
        ids = {known.pieces[i]: int(i) for i in known.normal}
        order = np.unique(-known.scores, return_inverse=True)[1]
        joins = sorted(((ids[p[:k]] << 32 | ids[p[k:]]), int(order[i]) << 32 | i)
                       for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.keys = np.array([k for k, _ in joins], dtype=np.int64)
        self.ranks = np.array([r for _, r in joins], dtype=np.int64)
        # Most pairs are found by their own slot; those that share one are searched for.
        slots = self._slot(self.keys >> 32, self.keys & 0xFFFFFFFF)
        self.slots = np.zeros(_SLOTS, dtype=np.int32)
        self.slots[slots] = np.arange(len(self.keys))
        self.shared = np.bincount(slots, minlength=_SLOTS) > 1
        # Characters without a piece keep their code point behind the last id.
        self.letters = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i

    @staticmethod
    def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 0x9E3779B1 + right * 0x85EBCA77 >> 7) & (_SLOTS - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Order and id of the joined piece in one number (the order in the upper half)."""
        wanted = left << 32 | right
        slots = self._slot(left, right)
        at = self.slots[slots]
        search = np.flatnonzero(self.shared[slots])
        at[search] = np.minimum(np.searchsorted(self.keys, wanted[search]), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_PAIR)

    def encode(self, letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the pre-tokens ``letters[starts[i]:starts[i + 1]]``, and their offsets."""
        symbols = self.letters[letters]
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        ranks = np.full(len(symbols), _NO_PAIR)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            counts = np.diff(np.append(heads, len(owner)))
            best = np.minimum.reduceat(ranks, heads) >> 32
            going = np.repeat(best < _NO_PAIR >> 32, counts)
            if not going.all():
                done.append((owner[~going], symbols[~going]))
                best = np.repeat(best, counts)[going]
                symbols, owner, ranks = symbols[going], owner[going], ranks[going]
            else:
                best = np.repeat(best, counts)
            if len(symbols):
                symbols, owner, ranks = self._merge(symbols, owner, ranks, best)
        owners = np.concatenate([o for o, _ in done]) if done else np.zeros(0, dtype=np.int64)
        found = np.concatenate([s for _, s in done]) if done else owners
        order = np.argsort(owners, kind="stable")
        return self._with_bytes(found[order], owners[order], len(starts) - 1)

    def _merge(self, symbols, owner, ranks, best):
        at = np.flatnonzero((ranks >> 32 == best) & (ranks < _NO_PAIR))
        # Of overlapping places take every second one, from the left.
        fresh = np.append(True, np.diff(at) != 1)
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        at = at[self._in_order(symbols, owner, ranks, best, at)]
        symbols = symbols.copy()
        symbols[at] = ranks[at] & 0xFFFFFFFF
        stay = np.ones(len(symbols), dtype=bool)
        stay[at + 1] = False
        moved = at - np.arange(len(at))
        symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
        touched = np.zeros(len(symbols) + 1, dtype=bool)
        touched[moved] = touched[moved - 1] = True
        stale = np.flatnonzero(touched[:-1])
        ranks[stale] = _NO_PAIR
        stale = stale[stale < len(symbols) - 1]
        stale = stale[owner[stale] == owner[stale + 1]]
        ranks[stale] = self.rank(symbols[stale], symbols[stale + 1])
        return symbols, owner, ranks

    def _in_order(self, symbols, owner, ranks, best, at) -> np.ndarray:
        """Which merges of this round don't depend on an earlier one of the same pre-token.

        One merge can make a pair that goes before the next place of this
        round.  Such a pre-token only gets its leftmost merge now.
        """
        own = owner[at]
        first = np.append(True, own[1:] != own[:-1])
        several = ~first | np.append(own[1:] == own[:-1], False)
        some = np.flatnonzero(several)
        if not len(some):
            return first
        places, joined = at[some], ranks[at[some]] & 0xFFFFFFFF
        clash = np.zeros(len(some), dtype=bool)
        before = np.maximum(places - 1, 0)
        after = np.minimum(places + 2, len(symbols) - 1)
        follows = np.append(False, places[1:] == places[:-1] + 2)
        for near, left, right in (
                (owner[before] == own[some], symbols[before], joined),
                ((owner[after] == own[some]) & (after > places + 1), joined, symbols[after]),
                (follows, np.append(joined[:1], joined[:-1]), joined)):
            clash |= near & (self.rank(left, right) >> 32 <= best[places])
        return first | ~np.isin(own, own[some][clash])

    def _with_bytes(self, symbols, owners, n) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters without a piece as their UTF-8 bytes."""
        strange = np.flatnonzero(symbols >= self.size)
        widths = np.ones(len(symbols), dtype=np.int64)
        points = symbols[strange] - self.size
        widths[strange] = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        out = np.repeat(symbols, widths)
        spelled = points.astype(np.uint32).tobytes().decode("utf-32-le").encode("utf-8")
        out[np.repeat(symbols >= self.size, widths)] = (
            np.frombuffer(spelled, dtype=np.uint8).astype(np.int64) + self.first_byte)
        sizes = np.bincount(np.repeat(owners, widths), minlength=n)
        return out, np.append(0, np.cumsum(sizes))


@lru_cache(maxsize=2)
def merge_table(model: bytes) -> MergeTable:
    return MergeTable(model)


def token_lists(tokens: PreTokens, table: MergeTable, cache: SpellingCache) -> pa.Array:
    """The ids of each whole text."""
    ids, starts, sizes = cache.lists(tokens, table.encode)
    counts = sizes[tokens.kinds]
    flat = ids[ranges(starts[tokens.kinds], counts)]
    ends = np.append(0, np.cumsum(counts))[tokens.bounds]
    return pa.ListArray.from_arrays(ends.astype(np.int32), flat)


def encode(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace the text column by the ids of its whole text.

    The ids are those of the sentencepiece library without begin and end
    marks.  Null and empty texts get an empty list.  Rows are independent of
    each other: repeated rows and ties need no rule.
    """
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    frame = docs.select(*others, F.col(text_col).cast("string"))
    schema = T.StructType([*frame.schema.fields[:-1],
                           T.StructField(ids_col, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, alone, cache = merge_table(model), vocabulary(model).alone, SpellingCache()
        for batch in batches:
            for tokens in pre_tokens(batch.column(len(others)), alone):
                n = len(tokens.bounds) - 1
                own = [batch.column(k).slice(tokens.first, n) for k in range(len(others))]
                yield pa.RecordBatch.from_arrays([*own, token_lists(tokens, table, cache)],
                                                 schema.names)
    return frame.mapInArrow(run, schema)


def decode_lists(lists: pa.ListArray, model: bytes) -> pa.Array:
    """Texts of id lists, as the library's ``decode`` gives them."""
    known = vocabulary(model)
    spelled, starts, plain = _spellings(model)
    ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    bounds = np.append(0, np.cumsum(counts))
    widths = np.diff(starts)[ids]
    data = spelled[ranges(starts[:-1][ids], widths)]
    texts = np.append(0, np.cumsum(widths))[bounds]
    filled = np.flatnonzero(counts)
    # The blank put before the text goes.  Lists that don't start with one, or
    # that hold marks or broken characters, are left to the library.
    odd = np.zeros(len(counts), dtype=bool)
    if len(filled):
        odd[filled] = ~np.logical_and.reduceat(plain[ids], bounds[:-1][filled])
        whole = texts[1:] > texts[:-1]
        odd[filled] |= ~whole[filled]
        heads = filled[whole[filled]]
        odd[heads] |= data[texts[:-1][heads]] != 32
    raw = data.tobytes()
    try:
        raw.decode("utf-8")
    except UnicodeDecodeError:
        odd[filled] = True
    if not odd.any():
        keep = np.ones(len(data), dtype=bool)
        keep[texts[:-1][filled]] = False
        offsets = texts - np.append(0, np.cumsum(counts > 0))
        return pa.LargeStringArray.from_buffers(
            len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])
        ).cast(pa.string())
    return pa.array([known.processor.decode(ids[bounds[k]:bounds[k + 1]].tolist()) if odd[k]
                     else raw[texts[k]:texts[k + 1]].decode("utf-8")[1:] for k in range(len(counts))],
                    pa.string())


@lru_cache(maxsize=2)
def _spellings(model: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all pieces end to end, their offsets, and which ids are plain text."""
    known = vocabulary(model)
    plain = np.zeros(len(known.pieces), dtype=bool)
    plain[known.normal] = True
    plain[known.first_byte:known.first_byte + 256] = True
    parts = [p.replace(BLANK, " ").encode("utf-8") for p in known.pieces]
    for value in range(256):
        parts[known.first_byte + value] = bytes([value])
    return (np.frombuffer(b"".join(parts), dtype=np.uint8),
            np.append(0, np.cumsum([len(p) for p in parts])), plain)


def decode(tokens: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that a column of id lists stands for; a null list gives an empty text."""
    others = [c for c in tokens.columns if c != text_col]
    frame = tokens.select(*others)
    schema = T.StructType([*frame.schema.fields, T.StructField(text_col, T.StringType())])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lengths = batch.column(others.index(ids_col)).value_lengths().fill_null(0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(int(np.searchsorted(ends, before + DECODED_IDS, "right")), low + 1)
            part = batch.slice(low, high - low)
            texts = decode_lists(part.column(others.index(ids_col)), model)
            yield pa.RecordBatch.from_arrays([*part.columns, texts], schema.names)
            low = high
    return map_batches(frame, run, schema)


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    model = model_bytes()
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs, model), model)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def tokenized(docs: DataFrame, model: bytes) -> DataFrame:
    """Documents with their texts as token ids and the number of tokens, ready for packing."""
    return encode(docs, model).withColumn("n_tokens", F.size("ids").cast("long"))
