"""Stretches of text that repeat with a fixed period.

A run is a stretch of words with smallest period q (words q apart are
identical), at least two periods long, that no neighbouring word extends.

Periods below ``DIRECT`` are found by comparing the words with themselves that
many places on.  Longer ones are found scale by scale.  For periods from s to
2s - 1, every window of s words gives its minimizer, the smallest hash of s/2
neighbouring words.  Inside a run, windows one period apart hold the same
words, so their minimizers are equal and lie one period apart.  Such pairs are
the seeds, and each is extended to both sides as far as the words agree.

Hashes of words that repeat with a short period themselves would give far too
many equal pairs.  They lie in runs that an earlier scale has found, and the
ends of these runs serve as seeds instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import map_batches
from txnrisk.llm.words import WHITE_SPACE, Words, mix, ranges, words_of

#: Periods below this are found by comparing at each distance.  A power of two.
DIRECT = 32

_PAIR = np.uint64(0xD6E8FEB86659FD93)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
# Two hashes modulo primes below 2**31 decide how far words agree.
_FIELDS = ((np.uint64(2_147_483_647), 1_103_515_245), (np.uint64(2_147_483_629), 1_664_525))


class Runs(NamedTuple):
    """Runs as arrays: text, first word in the text, number of words, period."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(symbols: np.ndarray, bounds: np.ndarray, shortest: int = 12, direct: int = DIRECT) -> Runs:
    """All runs of ``shortest`` words or more, by text, start and period.

    ``symbols`` has a 64-bit value per word of all texts, end to end; text t
    has those from ``bounds[t]`` to ``bounds[t + 1]``.
    """
    counts = np.diff(bounds)
    texts = np.arange(len(counts))
    # Each text is followed by a value found nowhere else, so no run leaves its text.
    flat = np.empty(len(symbols) + len(counts), dtype=np.uint64)
    flat[ranges(bounds[:-1] + texts, counts)] = symbols
    flat[bounds[1:] + texts] = mix(texts.astype(np.uint64) + np.uint64(1) << np.uint64(32))
    begins = bounds[:-1] + texts
    least = min(shortest, direct // 2)

    found = [_direct_runs(flat, begins, period, least) for period in range(1, direct)]
    runs = _distinct(found)
    size, hashes = 1, flat
    scale = direct
    while True:
        long = counts >= 2 * scale
        if not long.any():
            break
        if not long.all():
            places = ranges(begins[long], counts[long] + 1)
            flat, hashes = flat[places], hashes[places]
            texts, counts = texts[long], counts[long]
            begins = np.cumsum(counts + 1) - counts - 1
        while size < scale // 2:
            longer = np.full(len(hashes), _NONE)
            longer[:-size] = mix(hashes[:-size] * _PAIR + hashes[size:])
            hashes, size = longer, 2 * size
        runs = _distinct([runs, _runs_at_scale(flat, hashes, texts, begins, runs, scale, least)])
        scale *= 2
    runs = Runs(*(column[runs.length >= shortest] for column in runs))
    order = np.lexsort((runs.period, runs.start, runs.text))
    return Runs(*(column[order] for column in runs))


def _distinct(parts: list[Runs]) -> Runs:
    """Each stretch once.  One found with several periods has the smallest as its own."""
    columns = [np.concatenate(column) for column in zip(*parts)]
    order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
    columns = [column[order] for column in columns]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns[:3]], axis=0)
    return Runs(*(column[new] for column in columns))


def _direct_runs(flat: np.ndarray, begins: np.ndarray, period: int, least: int) -> Runs:
    """Stretches whose words equal those ``period`` places on."""
    same = np.flatnonzero(flat[period:] == flat[:-period])
    opens = np.flatnonzero(np.diff(same, prepend=-2) > 1)
    length = np.diff(opens, append=len(same)) + period
    enough = length >= max(2 * period, least)
    start, length = same[opens[enough]], length[enough]
    text = np.searchsorted(begins, start, "right") - 1
    return Runs(text, start - begins[text], length, np.full(len(start), period))


def _runs_at_scale(flat: np.ndarray, hashes: np.ndarray, texts: np.ndarray, begins: np.ndarray,
                   known: Runs, scale: int, least: int) -> Runs:
    """Runs with periods from ``scale`` to ``2 * scale - 1``, perhaps with multiples of their periods."""
    half = scale // 2
    # Runs that hold hashed stretches of a short period, as places in ``flat``.
    own = np.searchsorted(texts, known.text)
    use = (2 * known.period <= half) & (known.length >= half)
    use &= texts[np.minimum(own, len(texts) - 1)] == known.text
    low = begins[own[use]] + known.start[use]
    high, period = low + known.length[use], known.period[use]

    if len(low):
        inside = np.zeros(len(flat) + 1, dtype=np.int64)
        np.add.at(inside, low, 1)
        np.add.at(inside, high - half + 1, -1)
        hashes = np.where(np.cumsum(inside[:-1]) > 0, _NONE, hashes)
    minimizers = _minimizers(hashes, scale - half + 1)
    minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
    seeds = [_pairs(hashes[minimizers], minimizers, minimizers, scale)]
    if len(low):
        order = np.lexsort((low, period))
        low, high, period = low[order], high[order], period[order]
        seeds += [_pairs(period, low, low, scale), _pairs(period, high, high - half, scale),
                  _touching(flat, low, high, period, scale)]
    place, period = np.unique(np.concatenate(seeds, axis=1), axis=1)
    start, length = _extended(flat, place, period)
    enough = length >= np.maximum(2 * period, least)
    start, length, period = start[enough], length[enough], period[enough]
    own = np.searchsorted(begins, start, "right") - 1
    return Runs(texts[own], start - begins[own], length, period)


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest hash of some ``width`` neighbouring places."""
    if len(hashes) < width:
        return np.zeros(0, dtype=np.int64)
    smallest = _sliding(np.minimum, hashes, width)
    edge = np.zeros(width - 1, dtype=np.uint64)
    reached = _sliding(np.maximum, np.concatenate([edge, smallest, edge]), width)
    return np.flatnonzero((reached == hashes) & (hashes != _NONE))


def _sliding(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``function`` over every ``width`` neighbouring values, by doubling the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = function(values[:-step], values[step:])
        done += step
    return values


def _pairs(group: np.ndarray, place: np.ndarray, seed: np.ndarray, scale: int) -> np.ndarray:
    """(seed, distance) of places in one group, ``scale`` to ``2 * scale - 1`` apart.

    Rows are sorted by group, then place.
    """
    found, step = [np.zeros((2, 0), dtype=np.int64)], 1
    left = np.arange(len(place))
    while len(left := left[left + step < len(place)]):
        distance = place[left + step] - place[left]
        near = (group[left + step] == group[left]) & (distance < 2 * scale)
        left, distance = left[near], distance[near]
        far = distance >= scale
        found.append(np.stack([seed[left[far]], distance[far]]))
        step += 1
    return np.concatenate(found, axis=1)


def _touching(flat: np.ndarray, low: np.ndarray, high: np.ndarray, period: np.ndarray, scale: int) -> np.ndarray:
    """Seeds around places where two runs of one period meet out of step.

    There, words agree at every distance that brings both runs into step.
    """
    found = [np.zeros((2, 0), dtype=np.int64)]
    for k in np.flatnonzero((period[1:] == period[:-1]) & (low[1:] <= high[:-1]) & (low[1:] > low[:-1])):
        step, first, second = int(period[k]), int(low[k]), int(low[k + 1])
        unit = flat[second:second + step]
        turns = np.lib.stride_tricks.sliding_window_view(flat[first:first + 2 * step - 1], step)
        for turn in np.flatnonzero(turns[:, 0] == unit[0]):
            if np.array_equal(turns[turn], unit):
                shift = (second - first - int(turn)) % step
                longest = min(high[k] - first, high[k + 1] - second, 2 * scale - 1)
                distance = np.arange(scale + (shift - scale) % step, longest + 1, step)
                found.append(np.stack([np.maximum(first, second - distance), distance]))
                break
    return np.concatenate(found, axis=1)


def _extended(flat: np.ndarray, place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the stretch around each place in which words ``period`` apart agree."""
    if not len(place):
        return place, place
    sums = [_hash_sums(flat, prime, base) for prime, base in _FIELDS]

    def agree(a: np.ndarray, distance: np.ndarray, n: int) -> np.ndarray:
        """Whether the ``n`` words from ``a`` equal those ``distance`` places on."""
        b, out = a + distance, np.ones(len(a), dtype=bool)
        for (prime, base), total in zip(_FIELDS, sums):
            moved = (total[a + n] - total[a]) % prime * _powers(int(prime), base, len(flat))[distance]
            out &= moved % prime == (total[b + n] - total[b]) % prime
        return out

    after, before = np.zeros_like(place), np.zeros_like(place)
    for step in 2 ** np.arange(len(flat).bit_length() - 1, -1, -1):
        k = np.flatnonzero(place + period + after + step <= len(flat))
        after[k] += step * agree(place[k] + after[k], period[k], step)
        k = np.flatnonzero(place - before >= step)
        before[k] += step * agree(place[k] - before[k] - step, period[k], step)
    return place - before, before + after + period


@lru_cache(maxsize=4)
def _power_table(prime: int, base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo ``prime`` for i < size, a power of two."""
    table, factor = np.ones(1, dtype=np.uint64), base
    while len(table) < size:
        table = np.concatenate([table, table * np.uint64(factor) % np.uint64(prime)])
        factor = factor * factor % prime
    return table


def _powers(prime: int, base: int, n: int) -> np.ndarray:
    return _power_table(prime, base, 1 << max(n - 1, 1).bit_length())[:n]


def _hash_sums(flat: np.ndarray, prime: np.uint64, base: int) -> np.ndarray:
    """Sums of the first 0, 1, 2 ... words, each times a power of its place."""
    sums = np.zeros(len(flat) + 1, dtype=np.uint64)
    np.cumsum(flat % prime * _powers(int(prime), base, len(flat)) % prime, out=sums[1:])
    return sums


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shortest: int = 12) -> DataFrame:
    """Find all runs of ``shortest`` words or more in whole texts, and cut their repetitions.

    Words are runs of anything but ASCII white space.  Returns a row per input
    row: the id, ``n_words``, ``runs`` (array of start, length and period in
    words, by start, then period) and ``collapsed`` (the words joined by one
    blank, without those that some run holds after its first period).  Null
    and blank texts have no words, no runs and an empty ``collapsed``.
    """
    kept = docs.select(id_col, F.col(text_col).alias("__text"))
    long = T.LongType()
    run = T.StructType([T.StructField(name, long, False) for name in ("start", "length", "period")])
    schema = T.StructType([kept.schema[0], T.StructField("n_words", long),
                           T.StructField("runs", T.ArrayType(run, False)), T.StructField("collapsed", T.StringType())])

    def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in words_of(batch.column(1), WHITE_SPACE):
            runs = find_runs(words.hashes(), words.bounds, shortest)
            offsets = np.searchsorted(runs.text, np.arange(len(words.bounds)))
            structs = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in runs[1:]],
                                                 fields=[pa.field(name, pa.int64(), False) for name in run.names])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, len(words.counts)), pa.array(words.counts),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs), _collapsed(words, runs)],
                schema.names)
    return map_batches(kept, find, schema)


def _collapsed(words: Words, runs: Runs) -> pa.Array:
    """The words outside the repetitions of ``runs``, joined by blanks, for each text."""
    low = words.bounds[runs.text] + runs.start
    repeated = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(repeated, low + runs.period, 1)
    np.add.at(repeated, low + runs.length, -1)
    kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
    owner = np.searchsorted(words.bounds, kept, "right") - 1
    joined = np.append(owner[1:] == owner[:-1], False)[:len(kept)]

    # Each word but a text's last takes the white space after it along, as a blank.
    data = words.data.copy()
    data[words.ends[kept[joined]]] = 0x20
    edges = np.zeros(len(data) + 2, dtype=np.int8)
    edges[words.starts[kept]] += 1
    np.subtract.at(edges, words.ends[kept] + joined, 1)
    inside = np.cumsum(edges[:-2], dtype=np.int8).astype(bool)
    text = data[inside]
    sizes = np.zeros(len(words.counts), dtype=np.int64)
    np.add.at(sizes, owner, words.ends[kept] + joined - words.starts[kept])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest run, and digests of all its runs and of the text without repetitions.

    Of equally long runs the first counts, then the one with the smallest
    period.  ``exponent_milli`` is its length in thousandths of its period.
    """
    found = periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("brief"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.back")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.brief")).alias("period"),
        F.expr("1000 * best.length div -best.brief").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
