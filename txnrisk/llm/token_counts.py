"""Token counts under a unigram vocabulary, by dynamic programming on a trie.

The best split of a word into pieces extends the best splits of its prefixes.
Distinct pre-tokens therefore go into a trie, each node of which gets its best
score and the number of pieces behind it once, however many words share it;
a pre-token's count is read off its last node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.pieces import SpellingCache, model_bytes, pre_tokens, vocabulary
from txnrisk.llm.tables import read
from txnrisk.llm.words import mix

#: Offset of the Zipf-Mandelbrot law that turns a piece's rank into a probability.
RANK_OFFSET = 2.7
#: A character without a piece scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
#: Longer pre-tokens share few prefixes and are scored one by one.
TRIE_DEPTH = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)


def piece_log_probabilities(model: bytes) -> dict[str, float]:
    """Log probability of each piece, by its rank in the vocabulary file.

    The file orders pieces by how early they were merged, which follows their
    frequency; the probability of rank r is proportional to 1 / (r + 2.7).
    """
    known = vocabulary(model)
    weights = 1.0 / (np.arange(1, len(known.normal) + 1) + RANK_OFFSET)
    logs = np.log(weights / weights.sum())
    return {known.pieces[i]: float(s) for i, s in zip(known.normal, logs, strict=True)}


class UnigramScorer:
    """Counts the pieces of the most probable split of pre-tokens."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, scores))
        self.by_length = []
        for size in range(1, self.longest + 1):
            own = [p for p in scores if len(p) == size]
            letters = np.array([[ord(c) for c in p] for p in own], dtype=np.uint64).reshape(-1, size)
            hashes = np.zeros(len(own), dtype=np.uint64)
            for k in range(size):
                hashes = hashes * _BASE + mix(letters[:, k] + np.uint64(1))
            order = np.argsort(hashes)
            self.by_length.append((hashes[order], np.array([scores[p] for p in own])[order]))

    def counts(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Number of pieces of each ``letters[starts[i]:starts[i + 1]]``."""
        lengths = np.diff(starts)
        out = np.zeros(len(lengths), dtype=np.int64)
        long_words = np.flatnonzero(lengths > TRIE_DEPTH)
        for k in long_words:
            out[k] = self.count_one("".join(map(chr, letters[starts[k]:starts[k + 1]])))
        left = np.flatnonzero((lengths > 0) & (lengths <= TRIE_DEPTH))
        at = np.zeros(len(left), dtype=np.int64)
        # Nodes of all levels so far; node 0 is the root.
        parent, hashes = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.uint64)
        best, pieces = np.zeros(1), np.zeros(1, dtype=np.int64)
        depth = 0
        while len(left):
            step, inverse = np.unique(at << 21 | letters[starts[left] + depth], return_inverse=True)
            above, letter = step >> 21, step & 0x1FFFFF
            base = len(parent)
            own = hashes[above] * _BASE + mix(letter.astype(np.uint64) + np.uint64(1))
            # A single unknown character costs one token per UTF-8 byte.
            score = best[above] + self.unknown
            count = pieces[above] + 1 + (letter >= 0x80) + (letter >= 0x800) + (letter >= 0x10000)
            start, power = above, hashes[:1] + _BASE
            for size in range(1, min(self.longest, depth + 1) + 1):
                keys, values = self.by_length[size - 1]
                if len(keys):
                    wanted = own - hashes[start] * power
                    found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    total = best[start] + values[found]
                    better = (keys[found] == wanted) & ((total > score) | (size == 1))
                    score = np.where(better, total, score)
                    count = np.where(better, pieces[start] + 1, count)
                start, power = parent[start], power * _BASE
            parent, hashes = np.append(parent, above), np.append(hashes, own)
            best, pieces = np.append(best, score), np.append(pieces, count)
            at = inverse + base
            depth += 1
            ended = lengths[left] == depth
            out[left[ended]] = pieces[at[ended]]
            left, at = left[~ended], at[~ended]
        return out

    def count_one(self, word: str) -> int:
        """The same for one word, prefix by prefix."""
        best, pieces = [0.0], [0]
        for end in range(1, len(word) + 1):
            single = self.scores.get(word[end - 1])
            score = best[-1] + (self.unknown if single is None else single)
            count = pieces[-1] + (len(word[end - 1].encode()) if single is None else 1)
            for start in range(end - 2, max(end - self.longest, 0) - 1, -1):
                own = self.scores.get(word[start:end])
                if own is not None and best[start] + own > score:
                    score, count = best[start] + own, pieces[start] + 1
            best.append(score)
            pieces.append(count)
        return pieces[-1]


@lru_cache(maxsize=2)
def _scorer(model: bytes) -> UnigramScorer:
    return UnigramScorer(piece_log_probabilities(model))


def token_counts(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``n_tokens`` and ``n_words`` (pre-tokens) of its whole text.

    Blanks belong to the word they stand before.  Null and empty texts count
    0.  Of equally probable splits the one whose last piece is shorter counts.
    Rows are independent of each other.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_tokens", "n_words")]
    frame = docs.select(*others, F.col(text_col).cast("string"))
    schema = T.StructType([*frame.schema.fields[:-1], T.StructField("n_tokens", T.LongType()),
                           T.StructField("n_words", T.LongType())])

    def terminals(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _scorer(model).counts(letters, starts), np.arange(len(starts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, alone = SpellingCache(), vocabulary(model).alone
        for batch in batches:
            for tokens in pre_tokens(batch.column(len(others)), alone):
                values, places, _ = cache.lists(tokens, terminals)
                sums = np.append(0, np.cumsum(values[places][tokens.kinds]))[tokens.bounds]
                n = len(tokens.bounds) - 1
                own = [batch.column(k).slice(tokens.first, n) for k in range(len(others))]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(np.diff(sums)), pa.array(np.diff(tokens.bounds))], schema.names)
    return frame.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts(docs, model_bytes())
