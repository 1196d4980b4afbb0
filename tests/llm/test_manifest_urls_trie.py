"""The dataset manifest, URL rules and the conversation trie against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from skyledger.llm import conversation_trie, dataset_manifest, url_filter

COLUMNS = ["doc_id", "lang", "text"]


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _proof(levels, place, digest):
    siblings = []
    for nodes in levels[:-1]:
        run, at = nodes[place // 8 * 8:place // 8 * 8 + 8], place % 8
        siblings += run[:at] + run[at + 1:]
        digest, place = _hash(*run[:at], digest, *run[at + 1:]), place // 8
    return siblings, digest


@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest_matches_trees_built_by_hand(spark, block_levels):
    rows = [(i, lang, None if i % 11 == 0 else f"Text É {i % 7}" * (i % 50)) for lang, n in ((None, 1), ("de", 75), ("en", 8), ("é", 9)) for i in range(n)]
    rows = [(k, lang, text) for k, (_, lang, text) in enumerate(rows)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 AS tree", "2 AS place", "3 AS total", "4 AS range")
    # Every fifth text comes back altered.
    received = {"text": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))}
    got = {r.doc_id: r for r in dataset_manifest.verify(df, COLUMNS, received, block_levels=block_levels).collect()}
    langs = defaultdict(list)
    for r in sorted(rows):
        langs[r[1]].append(r)
    names = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {n: _tree([_leaf(*r) for r in langs[n]]) for n in names}
    top = _tree([trees[n][-1][0] for n in names])
    assert len(got) == len(rows)
    for i, name in enumerate(names):
        for k, (doc, lang, text) in enumerate(langs[name]):
            back = text.lower() if text and doc % 5 == 0 else text
            inner, folded = _proof(trees[name], k, _leaf(doc, lang, back))
            outer, folded = _proof(top, i, folded)
            want = (trees[name][0][k], trees[name][-1][0], top[-1][0], _hash(*inner, *outer), folded, back == text)
            assert tuple(got[doc])[1:7] == want


def test_manifest_of_repeated_and_missing_keys_and_of_nothing(spark):
    schema = "doc_id long, lang string, text string"
    rows = [(None, "en", "a"), (None, "en", None), (3, "en", "same"), (3, "en", "same"), (3, None, "x" * 3_000_000)]
    got = dataset_manifest.verify(spark.createDataFrame(rows, schema), COLUMNS).collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    again = dataset_manifest.verify(spark.createDataFrame(rows[::-1], schema), COLUMNS).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    one = dataset_manifest.verify(spark.createDataFrame(rows[:1], schema), COLUMNS).first()
    assert one.leaf == one.subroot == one.root == _leaf(*rows[0]) and one.proof_sha256 == _hash()
    assert dataset_manifest.verify(spark.createDataFrame([], schema), COLUMNS).collect() == []


RULES = [("org", "/", "allow"), ("b.org", "/x/", "block"), ("b.org", "/x/y", "allow"), ("a.b.org", "/", "block"), ("com", "/q", "block")]


def _judged(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_verdicts_match_the_rules_read_one_by_one(spark):
    rnd = random.Random(3)
    hosts = ["org", "b.org", "a.b.org", "A.B.Org", "z.a.b.org", "ab.org", "com", "x.com", "xcom", "net", "", "İ.com"]
    urls = [None, "", "b.org/x/", "x://", "http://b.org", "http://b.org?/x/", "ftp://b.org/x/y#z?", "a\nb://b.org/x/\ny", "http://b.org/x/" + "y" * 100_000,
            *[f"http://{rnd.choice(hosts)}{rnd.choice(['', '/', '/x', '/x/', '/x/y', '/q', '/Q', '/xx?/x/', '#/q'])}{rnd.randrange(50)}" for _ in range(600)]]
    pages = spark.createDataFrame([(u,) for u in urls], "url string").selectExpr("*", "1 AS rule", "2 AS key")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(urls)
    for r in got:
        assert tuple(r)[1:] == _judged(r.url)
    none = url_filter.judge_urls(pages, rules.limit(0)).filter("rule is null and verdict = 'allow'")
    assert none.count() == len(urls)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_a_cascade_is_exact_on_its_corpus(spark):
    corpus = spark.range(20_000).selectExpr("concat('k', id % 15000) AS key")
    listed = spark.range(700).selectExpr("concat('k', id * 20) AS key").unionByName(spark.createDataFrame([(None,), ("absent",)], "key string"))
    cascade = url_filter.fit_cascade(listed, corpus)
    assert len(cascade.levels) > 1
    found = {r.key for r in corpus.filter(cascade.contains(F.col("key"))).collect()}
    assert found == {f"k{i * 20}" for i in range(700)}


def test_rules_that_contradict_each_other_are_an_error(spark):
    rules = spark.createDataFrame([("a", "/", "allow"), ("a", "/", "block")], "host string, path string, verdict string")
    with pytest.raises(ValueError, match="one verdict"):
        url_filter.judge_urls(spark.createDataFrame([("x://a/",)], "url string"), rules)


def _starts(conversations):
    """The trie of ``{conv_id: [(role, text)]}``, worked out start by start."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for start in members:
        if start:
            children[start[:-1]] += 1
    for start, of in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", start[-1][1])) if start else 0
        for d in range(len(start) + 1):
            saved[start[:d]] += (len(of) - 1) * words
            leaves[start[:d]] += start not in children
    return {(min(of), len(start), min(members[start[:-1]]) if start else None, len(of), children.get(start, 0), leaves[start], saved[start],
             _hash(",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(start)))) for start, of in members.items()}


@pytest.mark.parametrize("task_turns", [5, 60, 1 << 16])
def test_trie_matches_starts_counted_one_by_one(spark, monkeypatch, task_turns):
    monkeypatch.setattr(conversation_trie, "IDS_TOGETHER", 4)
    rnd = random.Random(task_turns)
    # Invented turns: few different ones, so that conversations share starts; one conversation is long and one start is common.
    say = lambda: (rnd.choice(["user", "assistant", None]), rnd.choice(["yes", "no no", "", None, "maybe\tso  then"]))
    talks = {c: [("user", "hello there")] * (c % 3 > 0) + [say() for _ in range(rnd.randrange(6))] for c in range(5, 90)}
    talks[500] = [("user", "on and on")] * 120
    talks |= {c: list(talks[500][:7]) for c in range(600, 640)}
    rows = [(c, None if i == 0 else i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_trie.prefix_trie(turns.selectExpr("*", "1 AS depth", "2 AS node", "3 AS length"), every, task_turns).collect()
    clean = {c: [(role or "", text or "") for role, text in turns] for c, turns in talks.items()}
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _starts(clean)


def test_trie_of_nothing_and_of_repeated_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_trie.prefix_trie(spark.createDataFrame([], schema)).collect() == []
    got = conversation_trie.prefix_trie(spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "a")], schema)).collect()
    assert sorted((r.conv_id, r.depth, r.n_leaves) for r in got) == [(1, 0, 1), (1, 1, 1), (1, 2, 1)]
