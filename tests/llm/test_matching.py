"""Near duplicates, phrase search and repeated passages against brute force."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from txnrisk.llm import near_duplicates as near_duplicates_module
from txnrisk.llm.components import connected_components
from txnrisk.llm.near_duplicates import near_duplicates, shingle_sets, without_near_duplicates
from txnrisk.llm.phrase_index import build_index, covered_words, find_passages, without_benchmark_passages
from txnrisk.llm.repeated_passages import remove_repeated_passages
from txnrisk.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, words_of


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("separators, pattern", [
    (WHITE_SPACE, "[^\x20\x09-\x0D]+"), (NOT_ALPHANUMERIC, "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_match_the_pattern_at_any_chunk_size(separators, pattern):
    texts = ["Ab c\td", None, "", " ", "é,ö 9\x00z", "last", "first\x85x"]
    for size in (1, 7, 1 << 20):
        found = []
        for w in words_of(pa.array(texts), separators, size):
            raw = w.data.tobytes()
            found += [[raw[a:b].decode() for a, b in zip(w.starts[x:y], w.ends[x:y])]
                      for x, y in zip(w.bounds, w.bounds[1:])]
        assert [re.findall(pattern, lower(t)) for t in texts] == [[lower(x) for x in ws] for ws in found]


def test_components_of_chains_and_stars(spark):
    draw = random.Random(5)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)]
    links += [(draw.randrange(200, 260), draw.randrange(200, 260)) for _ in range(35)]
    links += [(7, 7), (3, 4), (4, 3)]
    nodes = {n for pair in links for n in pair}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components(nodes, links)
    assert {n: c for n, c in want.items() if n in got} == got
    assert all(want[n] == n for n in nodes - got.keys())


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates_equal_brute_force(documents, shingle):
    draw = random.Random(shingle)
    base = [[f"w{draw.randrange(400)}" for _ in range(draw.randrange(20, 120))] for _ in range(12)]
    texts = [edited(draw, b, draw.randrange(0, 1 + len(b) // 8)) for b in base for _ in range(9)]
    texts += [texts[0].upper(), "", "one", "One", "a b", "a  b", "b a"]
    draw.shuffle(texts)
    sets = []
    for text in texts:
        words = lower(text).split()
        n = min(shingle, len(words))
        sets.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(range(len(texts)), links)
    got = near_duplicates(documents(enumerate(texts)), shingle=shingle).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), want[k], want[k] == k) for k in range(len(texts))}


def template_pages(count):
    """Pages of which two thirds are the same words; every tenth page is a near copy of the one before."""
    draw, shared = random.Random(count), [f"menu{k}" for k in range(160)]
    pages = []
    for k in range(count):
        own = [f"w{draw.randrange(10 ** 9)}" for _ in range(40)]
        pages.append(pages[-1][:-1] + own[:1] if k % 10 == 9 else shared + own)
    return [" ".join(p) for p in pages]


def test_pages_of_one_template_are_not_compared_in_pairs(documents, monkeypatch):
    compared, meet = [], near_duplicates_module._rarest_shingles

    def counting(sets, percent):
        keys = meet(sets, percent)
        compared.append(keys.groupBy("band").count().selectExpr("sum(count * count)").first()[0] or 0)
        return keys
    monkeypatch.setattr(near_duplicates_module, "_rarest_shingles", counting)
    for count in (300, 1_200):
        rows = near_duplicates(documents(enumerate(template_pages(count))), shingle=2).collect()
        assert {r.doc_id: r.component_id for r in rows} == {k: k - (k % 10 == 9) for k in range(count)}
    assert 0 < compared[1] < 6 * compared[0]


def test_one_of_each_group_stays(documents, odd_documents):
    kept = without_near_duplicates(documents([(4, "a b c d e f"), (2, "a b c d e f"), (9, "other words")]))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9]
    assert kept.columns == odd_documents.columns
    assert without_near_duplicates(odd_documents).count() >= 11
    assert without_near_duplicates(odd_documents.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(documents):
    rows = [(1, "a b c")] * 3 + [(None, "d e f")] * 2 + [(4, " \n")] * 2 + [(5, None)] * 2
    kept = without_near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [
        (0, "d e f"), (1, "a b c"), (4, " \n"), (4, " \n"), (5, ""), (5, "")]


def test_shingle_sets_are_distinct_per_text():
    words = np.array([1, 2, 1, 2, 9, 1, 2], dtype=np.uint64)
    values, bounds = shingle_sets(words, np.array([0, 4, 4, 5, 7]), 2)
    assert np.diff(bounds).tolist() == [2, 0, 1, 1]
    assert values[bounds[3]] in values[:2]


def brute_hits(text, passages, size):
    pattern = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words, hit, items = re.findall(pattern, lower(text)), set(), set()
    for item, passage in passages:
        own = re.findall(pattern, lower(passage))
        n = min(size, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == own[k:k + n]:
                    hit |= set(range(at, at + n))
                    items.add(str(item))
    return len(words), len(hit), sorted(items)


def test_phrases_equal_brute_force(spark, documents):
    draw = random.Random(1)
    texts = [" ".join(draw.choice("abc") for _ in range(draw.randrange(0, 60))) for _ in range(60)] + [None]
    items = [(i, " ".join(draw.choice("abcABC") for _ in range(n))) for i, n in enumerate([0, 1, 3, 4, 5, 6, 7, 12])]
    table = spark.createDataFrame([*items, (None, "a a a"), (99, None)], "item_id long, text string")
    found = find_passages(build_index(documents(enumerate(texts))), table, size=4)
    got = {r.doc_id: (r.n_words, r.hits, r["items"]) for r in found.withColumn("hits", covered_words()).collect()}
    assert got == {k: brute_hits(t, items, 4) for k, t in enumerate(texts)}


def test_an_item_in_two_rows_is_listed_once(spark, documents):
    items = spark.createDataFrame([(7, "a b c"), (7, "c d e"), (8, "b c d")], "item_id long, text string")
    found = find_passages(build_index(documents([(1, "a b c d e")])), items, size=3).first()
    assert found["items"] == ["7", "8"]


def test_proximity_allows_words_off_their_place(spark, documents):
    index = build_index(documents([(1, "x alpha beta uh gamma delta"), (2, "alpha"), (3, "beta gamma delta")]))
    item = spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id long, text string")
    assert [r.doc_id for r in find_passages(index, item, slop=1).where("size(spans) > 0").collect()] == [1]
    assert find_passages(index, item).where("size(spans) > 0").count() == 0


def test_contaminated_documents_go(spark, documents, odd_documents):
    item = spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id long, text string")
    docs = documents([(1, "so A, b c d e f g h i j!"), (2, "a b c d e f g h i"), (3, None)])
    assert sorted(r.doc_id for r in without_benchmark_passages(docs, item).collect()) == [2, 3]
    assert without_benchmark_passages(odd_documents, item).count() == odd_documents.count()
    assert without_benchmark_passages(odd_documents, item.limit(0)).count() == odd_documents.count()


def test_later_copies_of_a_passage_go(documents):
    draw = random.Random(3)

    def prose(n):
        return " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n))
    passage = f"Start {prose(20)}. Then {prose(20)}. End é {prose(15)}."
    texts = {5: f"{prose(30)} {passage} {prose(9)}", 2: f"First {prose(30)}\n{passage} {prose(30)}",
             8: f"{prose(8)}\n{passage}\n{prose(8)} {passage}", 9: f"Clean {prose(60)}", 10: None, None: passage}
    out = {r.doc_id: r for r in remove_repeated_passages(documents(texts.items())).collect()}
    assert out[2].text == texts[2] and out[9].text == texts[9] and out[10].text is None and out[None].text == passage
    for k in (5, 8):
        assert passage not in out[k].text and out[k].text == texts[k].replace(passage, "")
        assert [texts[k][s.start:s.end] for s in out[k].removed] == [passage] * texts[k].count(passage)


def without_passages(texts, size):
    """Words that stay, by brute force over (id, text) pairs in the order of ids."""
    seen, out = set(), {}
    for key, text in sorted(texts):
        words = text.split()
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(lower(text).split()[at:at + size])
            if window in seen:
                gone |= set(range(at, at + size))
            seen.add(window)
        out[key] = [w for k, w in enumerate(words) if k not in gone]
    return out


def test_passages_need_no_capitals_or_marks(documents):
    draw = random.Random(8)
    passages = [[draw.choice("梦想的是在कखगعربي") + str(draw.randrange(10 ** 5)) for _ in range(n)]
                for n in (24, 25, 26, 40, 70)]
    texts = []
    for k in range(40):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(60)]
        for passage in draw.sample(passages, 2):
            at = draw.randrange(len(words))
            words[at:at] = passage
        texts.append((k, " ".join(words)))
    texts += [(50, "a b " * 40), (51, texts[3][1] + " " + texts[3][1])]
    got = {r.doc_id: r.text.split() for r in remove_repeated_passages(documents(texts)).collect()}
    assert got == without_passages(texts, 25)


def test_lines_and_parts_of_lines_go_alike(documents):
    draw = random.Random(12)
    lines = [" ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n)) for n in (8, 24, 25, 26, 30, 45, 60, 3)]
    texts = []
    for k in range(50):
        own = [" ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(draw.choice([4, 30]))) for _ in range(3)]
        chosen = [x if draw.random() < 0.7 else x.upper().replace(" ", " \t") for x in draw.sample(lines, 4)]
        if draw.random() < 0.4:
            # Part of a line, glued to other words.
            chosen[0] = own[0] + " " + " ".join(chosen[0].split()[:draw.randrange(20, 50)])
        texts.append((k, "\n".join(draw.sample(own + chosen, 7))))
    texts.append((60, texts[7][1]))
    got = {r.doc_id: r.text.split() for r in remove_repeated_passages(documents(texts)).collect()}
    assert got == without_passages(texts, 25)


def test_known_words_in_a_new_order_stay(documents):
    draw, names = random.Random(4), [f"NAME{k}" for k in range(50)]
    texts = {k: " ".join(draw.sample(names, 50)) for k in range(20)}
    assert {r.doc_id: r.text for r in remove_repeated_passages(documents(texts.items())).collect()} == texts


def test_repeated_passages_of_odd_rows(odd_documents):
    out = remove_repeated_passages(odd_documents)
    assert out.count() == odd_documents.count() and out.columns == [*odd_documents.columns, "removed"]
    assert remove_repeated_passages(odd_documents.limit(0)).count() == 0
