"""The prefix trie against one built from every prefix of every conversation. All turns are made up."""

import hashlib
import random

import pytest

from tidewatch.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def direct(conversations):
    """All nodes, from a dictionary of prefixes."""
    nodes = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(c)
    children, leaves, saved = {}, {}, {}
    for prefix in sorted(nodes, key=len, reverse=True):
        own = children.get(prefix, [])
        leaves[prefix] = sum(leaves[k] for k in own) or 1
        saved[prefix] = sum(saved[k] for k in own)
        if prefix:
            saved[prefix] += (len(nodes[prefix]) - 1) * len(prefix[-1][1].encode())
            children.setdefault(prefix[:-1], []).append(prefix)
    out = []
    for prefix, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        out.append((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members), len(children.get(prefix, [])),
                    leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(spark, turns_of, **options):
    rows = [(c, i, role, text, "x") for c, turns in turns_of.items() for i, (role, text) in enumerate(turns)]
    return sorted((tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), **options).collect()), key=repr)


@pytest.mark.parametrize("block", [1, 2, 8])
def test_equals_all_prefixes(spark, monkeypatch, block):
    """Many openings are shared; a third of the conversations are copies, some stop where others go on."""
    monkeypatch.setattr(trie, "BLOCK", block)
    monkeypatch.setattr(trie, "IDS", 16)
    rng = random.Random(block)
    common = [("user", "hällo"), ("assistant", "yes"), ("user", ""), ("assistant", "x" * 50), ("user", "go")]
    conversations = {}
    for c in range(-5, 120):
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["a", "b", "", "é"])) for _ in range(rng.randrange(7))]
        conversations[c] = common if c % 3 == 0 else common[: rng.randrange(6)] + own if c % 3 == 1 else own or [("user", "a")]
    conversations = {c: t or [("user", "a")] for c, t in conversations.items()}
    assert found(spark, conversations) == direct(conversations)


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(i,) for i in (3, 1, 2, 11)], "conv_id long")
    some = {2: [("user", "a")]}
    assert found(spark, some, conversations=ids) == direct({1: [], 3: [], 11: []} | some)
    assert found(spark, {}, conversations=ids) == direct({1: [], 2: [], 3: [], 11: []})
    assert found(spark, {}) == []


def test_nulls_and_repeated_rows(spark):
    rows = [(1, 4, "user", "b", ""), (1, None, None, None, ""), (1, 4, "user", "b", ""), (2, 0, "", "", ""), (2, 1, "user", "b", "")]
    got = sorted((tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == direct({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]})
