"""Rules, scores, tokens and chats against plain Python or the public libraries."""

import collections
import json
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from tests.llm.conftest import ODD_TEXTS
from txnrisk.llm import masked_scoring
from txnrisk.llm.chat_turns import (TURN_END, Messages, canonical_turns, format_turns, read_turns, trained_text)
from txnrisk.llm.line_rules import line_rules, without_shared_lines
from txnrisk.llm.masked_scoring import FREQUENT, SHARED, WindowNetwork, masked_scores, train_network, word_classes
from txnrisk.llm.pieces import model_bytes, vocabulary
from txnrisk.llm.preference_ranking import fit_ranking, held_out, learn_quality, with_quality
from txnrisk.llm.subwords import decode, encode
from txnrisk.llm.token_counts import UnigramScorer, piece_log_probabilities, token_counts
from txnrisk.llm.words import span_hashes


def random_texts(seed, n=300, letters="ab ntheir \n-=é."):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 80))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(documents):
    model = model_bytes()
    library = vocabulary(model).processor
    texts = [*ODD_TEXTS, *random_texts(1), *random_texts(2, letters=" ▁\\"), "=-" * 90]
    rows = decode(encode(documents(enumerate(texts)), model).withColumnRenamed("text", "was"), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.text == library.decode(ids)


def test_decoding_any_ids_equals_the_library(spark):
    model = model_bytes()
    library, draw = vocabulary(model).processor, random.Random(4)
    lists = [[draw.randrange(1, 400) for _ in range(draw.randrange(9))] for _ in range(200)]
    lists += [[draw.randrange(300, 32_000) for _ in range(5)] for _ in range(200)]
    table = spark.createDataFrame(list(enumerate(lists)), "k int, ids array<int>")
    for row in decode(table, model).collect():
        assert row.text == library.decode(lists[row.k])


def test_token_counts_equal_a_unigram_tokenizer(documents):
    scores = piece_log_probabilities(model_bytes())
    pieces = [("<unk>", 0.0), *[(f"<0x{b:02X}>", -1e5) for b in range(256)], *scores.items()]
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    texts = [t for t in random_texts(6) if t.strip()]
    for row in token_counts(documents(enumerate(texts)), model_bytes()).collect():
        words = re.findall(r"\n|▁+[^▁\n]*|[^▁\n]+", "▁" + texts[row.doc_id].replace(" ", "▁"))
        assert row.n_tokens == sum(len(library.encode(w).ids) for w in words)
    scorer = UnigramScorer(scores)
    word = "▁thenation"
    assert scorer.counts(np.array([ord(c) for c in word]), np.array([0, len(word)])).tolist() == [scorer.count_one(word)]


def test_rule_counts_equal_plain_python(documents, odd_documents):
    texts = [*ODD_TEXTS, *random_texts(8, letters="ab#| \n\t"), "a b\na b\n \n \na b"]
    for row in line_rules(documents(enumerate(texts))).collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
        lines = collections.Counter(x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(lines.values()) - len(lines), len(covered))
    assert line_rules(odd_documents).count() == odd_documents.count()


def test_lines_above_the_limit_go(documents):
    def prose(k, n):
        return " ".join(f"w{k}x{i}" for i in range(n))
    rows = [(k, f"{prose(k, 60)}\nShared  banner\n{prose(-k - 1, 5)}") for k in range(6)]
    rows += [(9, "Shared banner\n" * 40 + prose(9, 20)), (10, None)]
    out = {r.doc_id: r.text for r in without_shared_lines(documents(rows)).collect()}
    assert out == {k: t.replace("Shared  banner\n", "") for k, t in rows[:6]}


def test_limits_follow_the_size_of_the_host(spark):
    # Made-up pages: some are mostly lines that their host shows on many pages.
    draw, rows = random.Random(6), []
    menus = [" ".join(f"menu{k}.{i}" for i in range(7)) for k in range(12)]
    for host, size in (("small", 20), (None, 20), ("large", 2_000)):
        for _ in range(size):
            own = " ".join(f"w{draw.randrange(10 ** 9)}" for _ in range(draw.choice([15, 60, 90])))
            shown = draw.sample(menus, 11) if draw.random() < 0.6 else [menus[-1]] * (draw.random() < 0.05)
            rows.append((len(rows), host, "\n".join([*shown, own, f"rare line {draw.randrange(size // 6)}"])))
    pages = collections.Counter(host for _, host, _ in rows)
    seen = collections.Counter((host, line) for _, host, text in rows for line in set(text.split("\n")))
    expected = {}
    for k, host, text in rows:
        lost = sum(len(line.split()) for line in set(text.split("\n")) if seen[host, line] > max(5, pages[host] / 10))
        n = len(text.split())
        expected[k] = (lost, n >= 50 and 10 * (n - lost) >= 3 * n)
    out = line_rules(spark.createDataFrame(rows, "doc_id long, source string, text string")).where("not base_failed")
    out = {r.doc_id: (r.removed_words, r.kept) for r in out.collect()}
    assert out == {k: v for k, v in expected.items() if k in out}
    for host in pages:
        verdicts = [out[k][1] for k, h, _ in rows if h == host and k in out]
        assert 0 < sum(verdicts) < len(verdicts)


def test_ranking_orders_held_out_documents(documents, spark):
    draw = random.Random(2)
    texts, labels = [], []
    for k in range(400):
        words = [f"word{draw.randrange(999)}" for _ in range(draw.randrange(20, 90))]
        labels.append((k, int(k % 4 > 0)))
        texts.append(" ".join(words) if k % 4 else "!! ".join(words).upper())
    docs = documents(enumerate([*texts, None, ""]))
    table = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, quality int")
    rows = with_quality(docs, learn_quality(docs, table)).withColumn("out", held_out("doc_id")).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in rows if r.out and r.doc_id < 400)
    assert with_quality(docs, learn_quality(docs, table.limit(0))).where("score < 0.3").count() == 0


def test_ranking_without_both_classes_accepts_all():
    ranking = fit_ranking(np.ones((3, 2)), np.array([True] * 3))
    assert (ranking.scores(np.zeros((2, 2))) > 0.3).all()


def test_masked_scores_prefer_the_order_they_learnt(documents, odd_documents):
    draw = random.Random(9)
    cycle = [f"k{i}" for i in range(8)]

    def text(words, start):
        return " ".join(words[(start + i) % len(words)] for i in range(80))
    rows = [(k, text(cycle, k)) for k in range(600)]
    rows += [(1000 + k, " ".join(draw.choice(cycle) for _ in range(80))) for k in range(30)]
    out = {r.doc_id: r.per_word for r in masked_scores(documents(rows)).collect()}
    assert max(out[1000 + k] for k in range(30)) < min(out[k] for k in range(600))
    odd = masked_scores(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert all((r.per_word is None) == (r.n_words == 0) and r.log_likelihood <= 0 for r in odd)
    assert masked_scores(odd_documents.limit(0)).count() == 0


def test_words_of_a_shared_class_count_by_their_frequency(documents):
    def shared_class(word):
        data = np.frombuffer(word.encode(), dtype=np.uint8)
        return int(span_hashes(data, np.array([0]), np.array([len(data)]), lower=True)[0] % np.uint64(SHARED))
    often, once = [w for w in (f"w{k}" for k in range(999)) if shared_class(w) == 5][:2]
    common = " ".join(f"common{k}" for k in range(FREQUENT))
    rows = [(k, common) for k in range(40)] + [(100 + k, f"common1 {often} common2") for k in range(20)]
    out = {r.doc_id: r.log_likelihood for r in masked_scores(documents([*rows, (200, f"common1 {once} common2")])).collect()}
    assert out[100] - out[200] == pytest.approx(np.log(20))


def test_scores_equal_plain_python(documents, monkeypatch):
    draw = random.Random(4)
    rows = [(k, " ".join(draw.choice(["The", "cat", f"w{draw.randrange(900)}"]) for _ in range(draw.randint(0, 60))))
            for k in range(60)]
    network = WindowNetwork(np.random.default_rng(1).normal(0, 0.5, len(WindowNetwork().flat)))
    monkeypatch.setattr(masked_scoring, "train_network", lambda blocks: network)
    docs = documents(rows)
    classes, table = word_classes(docs)
    counts = {r.word: r.n for r in table.collect()}
    sizes = collections.Counter()
    for word, n in counts.items():
        sizes[int(classes.of(np.array([word]).view(np.uint64))[0])] += n
    for row in masked_scores(docs).collect():
        words = [np.frombuffer(w.lower().encode(), dtype=np.uint8) for w in rows[row.doc_id][1].split()]
        hashes = [span_hashes(w, np.array([0]), np.array([len(w)]), lower=True) for w in words]
        own = [int(classes.of(h)[0]) for h in hashes]
        total = 0.0
        for k, kind in enumerate(own):
            seen = [own[k + step] if 0 <= k + step < len(own) else 0 for step in (-2, -1, 1, 2)]
            hidden = np.tanh(sum(network.embed[place][c].astype(float) for place, c in enumerate(seen)))
            scores = (hidden @ network.out + network.bias)[1:]
            total += scores[kind - 1] - np.log(np.exp(scores).sum())
            if kind in sizes:
                total += np.log(counts[int(hashes[k].view(np.int64)[0])] / sizes[kind])
        assert row.log_likelihood == pytest.approx(total, rel=1e-4, abs=1e-6) and row.n_words == len(words)


def test_training_predicts_every_word(spark):
    text = bytes(range(5, 12))
    table = spark.createDataFrame([(bytearray(text), [(3,), (4,)])], "classes binary, rows array<struct<n_words: long>>")
    bias = train_network(table).bias
    assert bias[list(text)].min() > 0 > bias[12:].max()


def test_network_gives_probabilities():
    data = np.array([0, 0, 5, 6, 7, 0, 0], dtype=np.uint8)
    total = 0.0
    for k in range(1, 256):
        data[3] = k
        total += float(np.exp(WindowNetwork().log_probabilities(data, np.array([3]))[0]))
    assert total == pytest.approx(1, abs=1e-3)


# Made-up chats: ordinary words, and strings that chat templates use as marks.
SAID = ["hello", "</s>[INST] ok [/INST]", f"a\\b {TURN_END}<|turn|>", "\\<|x|> \\\\", "<s><<SYS>>é\n梦", "", "tab\t\"q\""]


def test_layouts_become_the_same_turns_and_back(spark):
    records, want = [], []
    for k, text in enumerate(SAID):
        answer = SAID[-k - 1] or "yes"
        text = text or "no"
        turns = [("user", text), ("assistant", answer)]
        for record in ({"messages": [{"role": r, "content": t} for r, t in turns]},
                       {"conversations": [{"from": r, "value": t} for r, t in (("human", text), ("gpt", answer))]},
                       {"prompt": text, "response": answer}, {"output": answer, "instruction": text}):
            records.append((len(records), json.dumps(record), "clash"))
            want.append(turns)
    for other in (None, "{not json", '{"unknown": 1}', "[]", '"text"'):
        records.append((len(records), other, "clash"))
        want.append(None)
    records.append((len(records), '{"messages": []}', "clash"))
    want.append([])
    chats = canonical_turns(spark.createDataFrame(records, "id int, record string, formatted string"))
    both = format_turns(chats).select("id", "turns", "formatted", read_turns().alias("back"), trained_text().alias("trained"))
    for row in both.collect():
        turns = want[row.id]
        assert (row.turns if turns is None else [tuple(t) for t in row.turns]) == turns
        assert [tuple(t) for t in row.back] == (turns or [])
        assert row.trained == "".join(t for r, t in turns or [] if r == "assistant")
        assert "</s>" not in row.formatted and "[INST]" not in row.formatted


def test_long_texts_further_fields_and_lists_of_parts(spark):
    # Made-up records.
    long = "ab " * 7_000_000
    parts = [{"type": "text", "text": "see "}, {"type": "image", "url": "x"}, "this", {"type": "text", "text": " one"}]
    records = [{"messages": [{"role": "user", "content": long}]},
               {"id": 7, "messages": [{"role": "user", "content": "a", "name": "Ann"}], "meta": {"tags": [1]}},
               {"messages": [{"role": "user", "content": parts}, {"role": "assistant", "content": None}]},
               {"prompt": parts, "response": "b", "score": 0.5}]
    table = spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)], "id int, record string")
    turns = {r.id: [tuple(t) for t in r.turns] for r in canonical_turns(table).collect()}
    assert turns == {0: [("user", long)], 1: [("user", "a")], 2: [("user", "see this one"), ("assistant", "")],
                     3: [("user", "see this one"), ("assistant", "b")]}
    deep = spark.createDataFrame([(0, '{"data": {"log": [{"who": "bot", "said": "x"}]}}')], "id int, record string")
    found = canonical_turns(deep, mappings=[Messages("data.log", "who", "said")]).first().turns
    assert [tuple(t) for t in found] == [("assistant", "x")]


def test_revisits_take_the_latest_earlier_response(spark):
    from txnrisk.llm.revisits import resolve_revisits
    rows = [  # id, address, time, kind, status, headers
        (1, "http://www.A.com/x/?b=2&a=1#top", "2024-01-01 10:00:00", "response", 200, {"ETag": '"1"', "Content-Type": "t"}),
        (2, "https://a.com/x?a=1&b=2", "2024-01-03 10:00:00", "response", 200, {"ETag": '"2"', "Date": "old"}),
        (3, "a.com:443/x?a=1&b=2", "2024-01-02 10:00:00", "revisit", 304, {"etag": 'W/"1"', "Content-Type": "n", "Date": "new"}),
        (4, "a.com/x?a=1&b=2", "2024-01-03 10:00:00", "revisit", 304, {"Date": "new"}),
        (5, "a.com/x?a=1&b=2", "2024-01-09 10:00:00", "revisit", 304, {"etag": '"1"'}),
        (6, "a.com/x?a=1&b=2", "2023-01-09 10:00:00", "revisit", 304, None),
        (7, None, "2024-01-09 10:00:00", "revisit", 304, None), (8, "a.com/x?a=1&b=2", None, "revisit", 304, None),
        (9, "a.com/x?a=1&b=2", "2024-01-05 10:00:00", "response", 404, {"ETag": '"9"'})]
    table = (spark.createDataFrame(rows, "record_id long, url string, at string, kind string, status int, headers map<string,string>")
             .selectExpr("*", "cast(at as timestamp) as captured_at"))
    got = {r.record_id: (r.refers_to, r.outcome, r.headers) for r in resolve_revisits(table).collect()}
    assert got[3] == (1, "resolved", {"etag": 'W/"1"', "content-type": "t", "date": "new"})
    assert got[4] == (2, "resolved", {"etag": '"2"', "date": "new"})
    assert got[5][:2] == (2, "changed")
    assert all(got[k][:2] == (None, "missing") for k in (6, 7, 8)) and len(got) == 6
    assert resolve_revisits(table.limit(0)).count() == 0
