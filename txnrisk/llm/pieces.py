"""Vocabulary files of SentencePiece models and the pre-tokens their pieces allow.

The files are small (about 500 KB), so their bytes travel with the task and no
executor needs the file.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from txnrisk.llm.words import CHUNK_BYTES, ranges, span_hashes, text_chunks

BLANK = "▁"  # stands for a blank inside pieces

#: Largest vocabulary file that is sent along with tasks.
MAX_MODEL_BYTES = 64 << 20


def model_bytes(path: str | None = None) -> bytes:
    """The vocabulary file; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if os.path.getsize(path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be sent to every task")
    with open(path, "rb") as file:
        return file.read()


class Vocabulary(NamedTuple):
    processor: sentencepiece.SentencePieceProcessor
    pieces: list[str]           # by id
    scores: np.ndarray          # by id
    normal: np.ndarray          # ids that stand for text (no control, unknown or byte pieces)
    first_byte: int             # id of byte 0; the others follow
    alone: np.ndarray           # byte values that no longer piece holds: pre-tokens of their own


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """Read a vocabulary and check that texts can be cut at blanks without changing a result."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    pieces = [processor.id_to_piece(i) for i in ids]
    normal = np.array([not (processor.is_byte(i) or processor.is_control(i)
                            or processor.is_unknown(i) or processor.is_unused(i)) for i in ids])
    texts = [pieces[i] for i in np.flatnonzero(normal)]
    known = set(texts)
    if "<0x00>" not in pieces:
        raise ValueError("the vocabulary has no byte pieces")
    if any(BLANK in p.lstrip(BLANK) for p in texts) or any(c not in known for p in texts for c in p):
        raise ValueError("pieces that span words, or hold characters that are no pieces, aren't supported")
    if processor.normalize(" ﬁ  a ") != f"{BLANK}{BLANK}ﬁ{BLANK}{BLANK}a{BLANK}":
        raise ValueError("vocabularies that rewrite texts aren't supported")
    joined = {c for p in texts if len(p) > 1 for c in p}
    alone = np.array([b < 0x20 and chr(b) not in joined for b in range(256)])
    scores = np.array([processor.get_score(i) for i in ids])
    return Vocabulary(processor, pieces, scores, np.flatnonzero(normal), pieces.index("<0x00>"), alone)


class PreTokens(NamedTuple):
    """Pre-tokens of texts ``first`` to ``first + n - 1``, the distinct ones spelled out once."""

    first: int
    bounds: np.ndarray      # n + 1 offsets of the texts in ``kinds``
    kinds: np.ndarray       # for each pre-token the number of its distinct spelling
    hashes: np.ndarray      # of the distinct spellings, rising
    letters: np.ndarray     # code points of the distinct spellings, end to end, blanks as BLANK
    starts: np.ndarray      # offsets of the spellings in ``letters``, one more than there are


def pre_tokens(column: pa.Array, alone: np.ndarray, chunk_bytes: int = CHUNK_BYTES,
               ) -> Iterator[PreTokens]:
    """Cut whole texts before each run of blanks.  A blank is put before every text that isn't empty."""
    for first, _, texts in text_chunks(column, chunk_bytes):
        data, texts = _with_blanks(column.slice(first, len(texts) - 1))
        blank, single = data == 32, alone[data]
        opens = blank | single
        opens[1:] &= ~blank[:-1] | single[1:]
        opens[1:] |= single[:-1]
        opens[texts[:-1][texts[:-1] < len(data)]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes, sample, kinds = np.unique(span_hashes(data, starts, ends), return_index=True,
                                     return_inverse=True)
        lengths = (ends - starts)[sample]
        spelled = data[ranges(starts[sample], lengths)]
        letters = np.frombuffer(spelled.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        heads = np.append(0, np.cumsum((spelled & 0xC0) != 0x80))
        letters = np.where(letters == 32, ord(BLANK), letters).astype(np.int64)
        yield PreTokens(first, np.searchsorted(starts, texts), kinds, hashes, letters,
                        heads[np.append(0, np.cumsum(lengths))])


def _with_blanks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of texts with a blank put before each that isn't empty."""
    column = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), BLANK, " ")
    blank, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    column = pc.if_else(pc.equal(column, empty), empty, pc.binary_join_element_wise(blank, column, empty))
    _, data, texts = next(text_chunks(column, column.nbytes + 1))
    return data, texts


class SpellingCache:
    """Number lists of the pre-tokens a task has met, so that each is worked out once.

    It starts anew when it holds ``limit`` pre-tokens, which bounds its memory
    and changes no result.
    """

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = self.counts = np.zeros(0, dtype=np.int64)
        self.values = np.zeros(0, dtype=np.int32)

    def lists(self, tokens: PreTokens, work_out: Callable[[np.ndarray, np.ndarray],
                                                          tuple[np.ndarray, np.ndarray]],
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(values, starts, counts) of the distinct spellings of ``tokens``."""
        if len(self.hashes) > self.limit:
            self._clear()
        at = np.searchsorted(self.hashes, tokens.hashes)
        known = np.zeros(len(at), dtype=bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == tokens.hashes[inside]
        new = np.flatnonzero(~known)
        sizes = np.diff(tokens.starts)[new]
        letters = tokens.letters[ranges(tokens.starts[:-1][new], sizes)]
        values, offsets = work_out(letters, np.append(0, np.cumsum(sizes)))
        self.starts = np.insert(self.starts, at[new], offsets[:-1] + len(self.values))
        self.counts = np.insert(self.counts, at[new], np.diff(offsets))
        self.hashes = np.insert(self.hashes, at[new], tokens.hashes[new])
        self.values = np.concatenate([self.values, values.astype(np.int32)])
        at = np.searchsorted(self.hashes, tokens.hashes)
        return self.values, self.starts[at], self.counts[at]
