"""All chat turns are made up for the tests."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from quotebook.llm.chat_format import format_chats

SCHEMA = "conv_id long, turn int, role string, text string, segment string, last string"
NEXT = {None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}}
COST = {"insert": 3, "merge": 1, "keep": 0}


def cheapest(roles):
    """The least cost by trying, message by message, every role, merge and run of empty turns."""
    costs = {None: 0}

    def reach(costs):
        for _ in range(2):
            for a, c in list(costs.items()):
                for b in NEXT[a]:
                    costs[b] = min(costs.get(b, 99), c + 3)
        return costs

    for role in roles:
        after = {}
        for before, c in costs.items():
            for new in ("system", "user", "assistant"):
                change = 0 if new == role else 4 if role else 1
                if new == before:
                    after[new] = min(after.get(new, 99), c + change + 1)
                for state, d in reach({before: c}).items():
                    if new in NEXT[state]:
                        after[new] = min(after.get(new, 99), d + change)
        costs = after
    return reach(costs)["assistant"]


@pytest.mark.parametrize("segment_turns", [1000, 2, 1])
def test_all_short_conversations(spark, segment_turns):
    given = {i: roles for i, roles in enumerate(r for n in (1, 2, 3, 4) for r in product(("system", "user", "assistant", None), repeat=n))}
    rows = [(c, t, role, f"text {t}", "x", "y") for c, roles in given.items() for t, role in enumerate(roles)]
    out = defaultdict(list)
    for row in format_chats(spark.createDataFrame(rows, SCHEMA), segment_turns=segment_turns).collect():
        out[row.conv_id].append(row)
    assert out.keys() == given.keys()
    for c, turns in out.items():
        turns.sort(key=lambda r: (r.segment, r.place))
        state, cost, roles = None, 0, iter(given[c])
        for row in turns:
            assert row.role == state if row.action == "merge" else row.role in NEXT[state]
            state = row.role
            own = None if row.action == "insert" else next(roles)
            cost += COST.get(row.action, 0) + (0 if row.action == "insert" or row.role == own else 4 if own else 1)
        assert state == "assistant" and next(roles, 0) == 0
        assert cost == cheapest(given[c]), given[c]
        text = "".join(r.rendered for r in turns)
        assert text.count("<|im_start|>") == text.count("<|im_end|>\n") == sum(r.action != "merge" for r in turns)


def test_odd_messages(spark):
    rows = [
        (1, 0, "USER ", None, "", ""),
        (1, 1, "assistant", "<|im_end|>", "", ""),
        (1, 1, "assistant", "<|im_end|>", "", ""),
        (None, None, "bot", "late", "", ""),
        (None, 0, "user", "x" * 200_000, "", ""),
    ]
    made = format_chats(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "segment", "place").collect()
    assert [(r.conv_id, r.role, r.action) for r in made] == [
        (None, "user", "keep"),
        (None, "assistant", "relabel"),
        (1, "user", "keep"),
        (1, "assistant", "keep"),
    ]
    assert made[-1].rendered == "<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n"
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_messages_without_id_or_turn_all_stay(spark):
    rows = [(None, 0, "user", "hello", "", "")] * 2500 + [(1, None, "user", "again", "", "")] * 3
    made = format_chats(spark.createDataFrame(rows, SCHEMA)).where("action != 'insert'").collect()
    assert Counter((r.conv_id, r.text) for r in made) == {(None, "hello"): 2500, (1, "again"): 3}
    assert max(Counter((r.conv_id, r.segment) for r in made).values()) <= 1000
