"""The conversation trie against one built in memory. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from vitalflow.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, turns string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].add(prefix)
    saved, leaves = defaultdict(int), defaultdict(int)
    for prefix, held in members.items():
        for d in range(len(prefix) + 1):
            saved[prefix[:d]] += (len(held) - 1) * len(prefix[-1][1]) if prefix else 0
            leaves[prefix[:d]] += prefix not in children
    ends = {p: ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(p)) for p, held in members.items()}
    return {(min(held), len(p), min(members[p[:-1]]) if p else None, len(held), len(children[p]) if p in children else 0, leaves[p], saved[p],
             hashlib.sha256(ends[p].encode()).hexdigest()) for p, held in members.items()}


@pytest.mark.parametrize("turns_per_block", [1, 7, 1 << 17])
def test_nodes_match_a_trie_in_memory(spark, turns_per_block):
    rng = random.Random(5)
    says = ["", "Hello there.", "What is it?", "Ünïcode \U0001f600"]
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(says)) for _ in range(rng.randint(1, 5))] for i in range(150)}
    conversations |= {1000 + i: [("system", "Be kind.")] * 2 for i in range(120)}  # copies
    conversations |= {2000 + i: [("system", "Be kind."), ("user", str(i))] for i in range(60)}  # one hot parent
    rows = [(c, None if t == 0 else t, r or None, x or None, "clash") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "No conversation.", None)], SCHEMA).repartition(5)
    got = prefix_trie.prefix_trie(prefix_trie.turn_sequences(df), turns_per_block).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_trie(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    sequences = spark.createDataFrame([(4, []), (3, [])], "conv_id long, turns array<struct<a long, b long, length int>>")
    assert [tuple(r) for r in prefix_trie.prefix_trie(sequences).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0
