import hashlib
import random

import pytest

from txnrisk.llm.prefix_trie import prefix_trie

TURN = "conv_id long, turn long, role string, text string, name string, depth long"


def plain_trie(sequences):
    """All nodes of ``{conv_id: [(role, text), ...]}``, found by listing every beginning."""
    nodes = {}
    for conv, said in sequences.items():
        for d in range(len(said) + 1):
            nodes.setdefault(tuple(said[:d]), []).append(conv)
    out = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n and m for m in nodes)]
        ends = ",".join(str(c) for c in sorted(members) if len(sequences[c]) == len(node))
        out.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                 sum(bool(m) and m[:-1] == node for m in nodes), len(childless),
                 sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def trie_of(spark, sequences, turnless=True):
    rows = [(c, t, role, text, "x", 3) for c, said in sequences.items() for t, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long") if turnless else None
    found = prefix_trie(spark.createDataFrame(rows, TURN), ids).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


@pytest.mark.parametrize("longest", [3, 21])
def test_nodes_of_made_up_conversations(spark, longest):
    # Made up: two roles and few texts, so that many beginnings are shared.
    draw = random.Random(longest)
    sequences = {-3: [], 70_000: [], 5: [("user", "é")] * longest}
    for conv in range(100, 160):
        start = draw.choice(list(sequences.values()))[:draw.randint(0, longest)]
        more = [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "bé"])) for _ in range(draw.randint(0, 4))]
        sequences[conv * 1_000] = [*start, *more][:longest]
    assert trie_of(spark, sequences) == plain_trie(sequences)


def test_one_conversation_in_most_rows_and_no_conversations(spark):
    same = {c: [("user", "hello"), ("assistant", "hi")] for c in range(0, 400_000, 1_000)}
    assert trie_of(spark, same, turnless=False) == plain_trie(same)
    assert trie_of(spark, {}) == set()


def test_odd_turns(spark):
    rows = [(1, None, "user", None, "x", 0), (1, 0, None, "b", "x", 0), (1, 0, None, "b", "x", 0),
            (2, 5, "user", "", "x", 0), (2, 9, "", "b", "x", 0), (None, 0, "user", "lost", "x", 0)]
    expected = plain_trie({1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", ""), ("", "b")]})
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURN)).collect()} == expected
