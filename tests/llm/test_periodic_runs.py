import hashlib
import random
import re

import numpy as np

from txnrisk.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words, shortest):
    """(start, length, period) of all runs, by comparing the words at every distance."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(shortest, 2 * period):
                    periods.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_words(draw):
    """Made-up words over two or three letters: random, nested, or out-of-step repetitions."""
    kind, size = draw.random(), draw.randint(0, 90)
    if kind < 0.3:
        return draw.choices("ab", k=size)
    if kind < 0.5:
        unit = ["a", *draw.choices("ab", k=draw.randint(0, 3))]
        return [w for _ in range(3) for w in (unit * draw.randint(1, 15))[draw.randint(0, 3):]]
    words = draw.choices("ab", k=draw.randint(1, 4))
    while len(words) < size:
        words = draw.choice([words + words, words + words[::-1], words * 2 + ["c"], words + words[:3]])
    return words[:130]


def test_all_runs_at_all_scales():
    draw = random.Random(11)
    for direct in (2, 4, 8, 32) * 60:
        texts = [made_words(draw) for _ in range(draw.randint(1, 4))]
        symbols = np.array([ord(w) for t in texts for w in t], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        shortest = draw.choice([2, 12])
        found = find_runs(symbols, np.cumsum([0, *map(len, texts)]), shortest, direct)
        for k, words in enumerate(texts):
            own = found.text == k
            assert list(zip(*(c[own].tolist() for c in found[1:]))) == plain_runs(words, shortest)


def test_long_periods(documents):
    draw = random.Random(5)
    part = [f"w{draw.randrange(500)}" for _ in range(3_000)]
    text = " ".join(part * 3 + part[:77] + ["end"])
    row = periodic_runs(documents([(1, text)])).first()
    assert [tuple(r) for r in row.runs] == [(0, 9_077, 3_000)]
    assert row.collapsed.split() == [*part, "end"] and row.n_words == 9_078


def test_digests_of_odd_documents(odd_documents, documents):
    draw = random.Random(2)
    docs = odd_documents.union(documents([(100 + k, "\t".join(made_words(draw)) + "\n ") for k in range(50)]))
    expected = []
    for doc in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")
        runs = plain_runs(words, 12) if len(set(words)) < len(words) else []
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        digest = [hashlib.sha256(t.encode()).hexdigest() for t in
                  ("".join(f"{a},{b},{c}\n" for a, b, c in runs), collapsed(words, runs))]
        expected.append((doc.doc_id, len(runs), start, length, period, runs and 1000 * length // period or None, *digest))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in run_digests(docs).collect())
    assert run_digests(documents([])).count() == 0
