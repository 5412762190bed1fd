"""The conversation trie against a plain version that lists every opening's members."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from quotebook.llm.conversation_trie import build_trie, conversation_paths

TURNS = "conv_id long, turn int, role string, text string, path string, id long, n string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        out.append(
            (min(own), len(node), above, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(out, key=str)


def trie_of(spark, conversations):
    """Turns are numbered from an odd start, and further columns bear names used inside."""
    rows = [
        (c, 5 + 2 * k, role, text, "p", -1, "n")
        for c, turns in conversations.items()
        for k, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, build_trie(conversation_paths(spark.createDataFrame(rows, TURNS), ids)).collect()), key=str)


def made_up_conversations(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Invented turns of few kinds, so that openings are shared at every depth; a third are all alike."""
    own = random.Random(seed)
    return {
        c * 3 - 40: [(own.choice("ab"), own.choice(["", "x", "éé", "zzz"])) for _ in range(own.randint(0, 6))]
        if c % 3
        else [("a", "x")] * 4
        for c in range(n)
    }


def _slices_of(rows: int):
    return lambda batch, column: (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


@pytest.mark.parametrize("rows_per_slice", [10_000, 64, 1])
def test_matches_brute_force_however_shards_are_cut(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr("quotebook.llm.conversation_trie.slices", _slices_of(rows_per_slice))
    conversations = made_up_conversations(400, 7)
    assert trie_of(spark, conversations) == brute_force(conversations)


def test_long_conversation_and_prefixes_of_it(spark):
    turns = [("user", f"turn {k}") for k in range(3000)]
    conversations = {1: turns, 2: turns[:1500], 3: turns[:2999] + [("user", "other")], 4: []}
    got = trie_of(spark, conversations)
    assert len(got) == 3002
    by_place = {(row[0], row[1]): row for row in got}
    assert by_place[(1, 0)][3:6] == (4, 1, 2) and by_place[(1, 1500)][3:6] == (3, 1, 2) and by_place[(3, 3000)][2] == 1


def test_empty_and_missing_values(spark):
    assert build_trie(conversation_paths(spark.createDataFrame([], TURNS))).collect() == []
    rows = [(1, None, None, None), (1, 2, "a", "b"), (2, 1, "", ""), (2, 2, "a", "b"), (2, 2, "a", "b"), (None, 1, "a", "b")]
    turns = spark.createDataFrame([(*r, None, None, None) for r in rows], TURNS)
    got = sorted(map(tuple, build_trie(conversation_paths(turns)).collect()), key=str)
    assert got == brute_force({1: [("", ""), ("a", "b")], 2: [("", ""), ("a", "b"), ("a", "b")]})


def test_roles_and_texts_do_not_run_together(spark):
    conversations = {1: [("a", "bc")], 2: [("ab", "c")], 3: [("", "abc")]}
    assert trie_of(spark, conversations) == brute_force(conversations)
