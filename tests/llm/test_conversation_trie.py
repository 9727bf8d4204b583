import hashlib
import random
import re

import numpy as np
import pytest

from itemflow.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """All nodes of ``{conv_id: [(role, text), ...]}`` as the trie gives them, from the definitions."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = lambda p: [q for q in nodes if len(q) == len(p) + 1 and q[:len(p)] == p]
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        ends = ",".join(str(c) for c in sorted(c for c in members if len(conversations[c]) == len(path)))
        rows.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children(path)),
                     sum(not children(p) for p in below), sum((len(nodes[p]) - 1) * words(p) for p in below),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def invented_conversations(seed):
    """Made-up conversations, many of which start alike; some have no turns."""
    r = random.Random(seed)
    say = lambda: (r.choice(["user", "bot"]), r.choice(["hello you", "yes", "", "no no\tno", "É"]))
    return {c * 3: [say() for _ in range(r.choice([0, 1, 2, 3, 6]))] for c in range(60)} | {500 + c: [("user", "the same")] * 9 for c in range(20)}


@pytest.mark.parametrize("stretch, cells", [(12, 1 << 15), (1, 1 << 15), (2, 1 << 3)])
def test_nodes_equal_a_plain_reading(spark, monkeypatch, stretch, cells):
    """Also where conversations are digested in short stretches, and with a sketch so small that it proves nothing."""
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    monkeypatch.setattr(conversation_trie, "IDS", stretch)
    if cells < 1 << 15:
        monkeypatch.setattr(conversation_trie, "_cells", lambda a, b, _: (a & 7, 8 + (b & 7)))
    told = invented_conversations(stretch)
    rows = [(c, None if k == 0 else k * 2 - 9, *turn, "x") for c, turns in told.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    found = conversation_trie.build_trie(spark.createDataFrame(rows, TURNS), ids)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(told)


def test_null_and_repeated_turns_and_empty_tables(spark):
    rows = [(1, 1, None, None, ""), (2, 1, "", "", ""), (2, 1, "", "", ""), (None, 1, "user", "no one", ""), (3, None, "", None, "")]
    found = conversation_trie.build_trie(spark.createDataFrame(rows, TURNS))
    told = {1: [("", "")], 2: [("", "")] * 2, 3: [("", "")]}
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(told)
    assert conversation_trie.build_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_the_sketch_never_calls_a_shared_prefix_single(spark):
    digests = np.random.default_rng(1).integers(-2**63, 2**63, (3000, 2))
    rows = spark.createDataFrame([(int(a), int(b)) for a, b in [*digests, *digests[:500]]], "a long, b long")
    bits = conversation_trie.sketch(rows, 3500)
    marked = conversation_trie.screen(rows.selectExpr("a", "b", "a as parent_a", "b as parent_b", "2 as depth").limit(3000), bits)
    shared = {(r.a, r.b) for r in marked.where("shared").collect()}
    twice = {tuple(d) for d in digests[:500].tolist()}
    assert twice <= shared and len(shared) < 700
