"""The prefix trie against a plain one."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from flowlab.llm import prefix_trie
from flowlab.llm.queries import shared_beginnings


def plain_trie(chats):
    """Rows of the trie over {conversation: turns}, walked node by node."""
    members = defaultdict(list)
    for chat, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(chat)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(str(c) for c in sorted(found) if len(chats[c]) == len(node)).encode()).hexdigest())
            for node, found in members.items()}


def trie_of(spark, chats):
    rows = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = prefix_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    return [tuple(r) for r in shared_beginnings(turns, spark.createDataFrame([(c,) for c in chats], "conv long")).collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_matches_the_plain_one(spark, seed):
    # Made-up chats: few different turns, many copies, some without a turn and one long chain.
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "é", "ok", "hello"]))
    chats = {c: [turn() for _ in range(draw.choice([0, 1, 2, 3, 3, 6]))] for c in range(0, 900, 3)}
    chats[1] = chats[0] + [turn() for _ in range(120)]
    chats |= {c: chats[1][:60] for c in range(2000, 2200)}
    got = trie_of(spark, chats)
    assert len(got) == len(set(got)) and set(got) == plain_trie(chats)


def test_odd_turns(spark):
    # Made-up turns: no number, equal numbers, repeated rows, nulls, and turns of no conversation.
    rows = [(7, 2, "a", "x"), (7, None, None, None), (7, 2, "a", "x"), (7, 2, "a", "b"), (None, 1, "a", "x")]
    turns = prefix_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted(map(tuple, turns.collect())) == [(7, 1, "", ""), (7, 2, "a", "b"), (7, 3, "a", "x"), (7, 4, "a", "x")]


def test_no_conversations_give_no_nodes(spark):
    assert trie_of(spark, {5: []})[0][:4] == (5, 0, None, 1)
    turns = spark.createDataFrame([], "conv long, position long, role string, text string")
    assert shared_beginnings(turns, turns.select("conv")).collect() == []
