"""Conversation starts, source mixes and spelling variants against brute force on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from callpulse.llm import mixing, prefixes, spelling


def brute_trie(conversations):
    """``conversations``: id to list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        path = tuple(conversations[c])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = Counter(path[:-1] for path in members if path)
    rows = set()
    for path, found in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        rows.add((found[0], len(path), members[path[:-1]][0] if path else None, len(found), children[path],
                  sum(not children[p] for p in below), saved,
                  hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()))
    return rows


def made_conversations():
    """Made up: many shared starts, copies, one that is the start of others, a long one and one without turns."""
    chooser = random.Random(3)
    said = [(role, text) for role in ("user", "assistant") for text in ("", "hi", "yes", "Grüße 😀")]
    found = {c: [chooser.choice(said) for _ in range(chooser.randint(1, 5))] for c in range(70)}
    for c in range(70, 100):
        found[c] = list(found[c % 7])
    found[100] = [("user", "more")] * 300
    found[101] = [("user", "more")] * 200
    found[102] = []
    return found


@pytest.mark.parametrize("block", [1, 7, 50_000])
def test_prefix_trie_matches_brute_force(spark, monkeypatch, block):
    conversations = made_conversations()
    rows = [(c, k, role, text or None, "x", b"y") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "x", b"y")],
                                  "conv_id long, turn int, role string, text string, path string, node binary")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    monkeypatch.setattr(prefixes, "BLOCK_PATHS", block)
    found = prefixes.prefix_trie(turns, ids).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_trie(conversations)


def test_blocks_of_any_size_agree():
    """The same paths in one block and cut into blocks give the same complete nodes."""
    chooser = random.Random(8)
    keys = [hashlib.md5(bytes([k])).digest() for k in range(3)]
    paths = sorted({b"".join(chooser.choice(keys) for _ in range(chooser.randint(0, 6))) for _ in range(60)})
    rows = [(p, [5] * (len(p) // 16), k, 1 + k % 3, "e") for k, p in enumerate(paths)]
    whole = list(prefixes.block_nodes(0, rows))
    assert len(whole) == len({p[: 16 * d] for p in paths for d in range(len(p) // 16 + 1)})
    assert sum(node[3] == 0 for node in whole) == 1


def test_prefix_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefixes.prefix_trie(turns).collect() == []


def test_ties_nulls_and_repeated_turns_count(spark):
    rows = [(1, None, "user", "a"), (1, 1, "user", "b"), (1, 1, "user", "b"), (2, None, "user", "a"), (2, 3, "user", "b"),
            (2, 4, "user", "b")]
    found = prefixes.prefix_trie(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert {(r.depth, r.n_convs) for r in found.collect()} == {(0, 2), (1, 2), (2, 2), (3, 2)}


def test_apportion_gives_seats_by_highest_quotient():
    chooser = np.random.default_rng(5)
    for _ in range(60):
        votes = chooser.integers(0, 50, chooser.integers(1, 9)).astype(float)
        most = chooser.integers(0, 40, len(votes))
        seats = int(chooser.integers(0, 90))
        given = np.zeros(len(votes), int)
        for _ in range(seats):
            quotients = [v / (2 * g + 1) if g < m else 0 for v, g, m in zip(votes, given, most)]
            if not max(quotients):
                break
            given[int(np.argmax(quotients))] += 1
        assert mixing.apportion(votes, seats, most).tolist() == given.tolist()


def test_excess_is_reshared_by_weight():
    assert mixing.reshared(np.array([100, 10, 10]), np.array([1, 5, 2]), 3).tolist() == [60, 30, 30]
    assert mixing.reshared(np.array([0, 0]), np.array([1, 5]), 3).tolist() == [0, 0]
    assert mixing.reshared(np.array([4, 4]), np.array([1, 3]), 3).tolist() == [2, 6]


def test_mix_takes_what_its_targets_say(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 5000)
    chooser = random.Random(2)
    rows = [(k, chooser.choice(["a", "a", "a", "b", "é", None]), "w " * chooser.randint(0, 120), k) for k in range(900)]
    rows += [(900, "b", None, 1), (901, "b", " \n", 1), (902, "b", "one " * 20_000, 1), (5, "a", "again " * 9, 1),
             (5, "a", "again " * 9, 1), (None, "a", "no id", 1), (903, "lonely", "word", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, size int")
    found = mixing.mix_sources(docs, (5, 2, 1)).collect()
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(map(str, (r[0] for r in rows)))
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(
        (r[0], r[1], len((r[2] or "").split())) for r in rows)
    taken, targets = Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        targets[r.source] = (r.target, r.source_size)
    total = sum(size for _, size in targets.values())
    assert sum(target for target, _ in targets.values()) == pytest.approx(total)
    for source, (target, size) in targets.items():
        assert target <= 3 * size + 1e-6
        assert abs(taken[source] - target) <= max(2 * mixing.BLOCK_WORDS, 0.01 * target)
    again = mixing.mix_sources(docs.repartition(5), (5, 2, 1)).collect()
    assert Counter(again) == Counter(found)
    assert Counter(mixing.mix_sources(docs, (5, 2, 1), seed=1).collect()) != Counter(found)


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix_sources(docs, (1,)).collect() == []


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_forms(texts, least=7):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += len(run) >= least
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def test_spelling_forms_match_brute_force(spark):
    """Words of few letters, so that many are one letter apart; all made up."""
    chooser = random.Random(6)
    words = ["".join(chooser.choice("abé") for _ in range(chooser.randint(6, 9))) for _ in range(400)]
    words += ["aaaaaaaa", "aaaaaaa", "aaaaaaaaa", "ÀBCDEFGH", "àBCDEFGH", "x" * 30, "x" * 29, "x" * 28]
    texts = [" ".join(chooser.choices(words, k=80)) for _ in range(60)]
    common = chooser.sample(words, 25) + ["aaaaaaaa", "x" * 30]
    texts += [", ".join([word] * chooser.choice([40, 200, 2500])) for word in common]
    texts += ["mnopqrst " * 300 + "mnopqrsu " * 25 + "mnopqxsu " * 2, "x" * 29 + " " + "x" * 29, None, "", "short", "9" * 10, texts[0]]
    docs = spark.createDataFrame([(text, "clash", 1) for text in texts], "text string, word string, n int")
    found = [tuple(r) for r in spelling.spelling_forms(docs).collect()]
    assert len(found) == len(set(found))
    expected = brute_forms(texts)
    assert set(found) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_no_words_have_no_forms(spark):
    assert spelling.spelling_forms(spark.createDataFrame([("a b",), (None,)], "text string")).collect() == []
