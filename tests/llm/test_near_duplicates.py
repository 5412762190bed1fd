import random

import pytest

from quotebook.llm import near_duplicates
from quotebook.llm.components import connect
from quotebook.llm.near_duplicates import group_near_duplicates
from tests.llm.samples import documents, lower, odd_texts, passage, unspaced


def roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text, n):
    words = unspaced(lower(text))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def edited(seed):
    """Copies of one text with a few words changed in each, so that some are linked and some are not."""
    own, words = random.Random(seed), passage(20, 150).split()
    for _ in range(own.randint(0, 6)):
        words[own.randrange(150)] = f"new{own.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("paired", "part"), [(32, 1000), (2, 7)])
def test_matches_brute_force(spark, monkeypatch, paired, part):
    monkeypatch.setattr(near_duplicates, "PAIRED_MEMBERS", paired)
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", part)
    texts = [*odd_texts(), *map(edited, range(40))]
    sets = [shingles(t, 5) for t in texts]
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    expected = roots(range(len(texts)), links)
    rows = group_near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
        assert row.kept == (expected[row.doc_id] == row.doc_id)


def test_rows_without_id_and_empty_table(spark):
    rows = documents(spark, ["a b c d e f", "a b c d e f", "other words only"]).selectExpr("nullif(doc_id, 1) AS doc_id", "text")
    assert sorted(map(str, ((r.doc_id, r.component_id, r.kept) for r in group_near_duplicates(rows).collect()))) == [
        "(0, 0, True)",
        "(2, 2, True)",
        "(None, 0, False)",
    ]
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_long_chains(spark):
    own = random.Random(3)
    names = own.sample(range(1000), 60)
    links = [*zip(names[:40], names[1:40]), *zip(names[40:], names[41:])]
    found = {r.id: r.root for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == roots(names, links)


def test_repeated_ids_with_different_texts_lose_no_link(spark):
    one, two = passage(60, 80), passage(61, 80)
    rows = [(5, one), (5, two), (5, two), (7, f"{one} end"), (8, f"{two} end"), (9, passage(62, 80)), (9, None)]
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [
        (5, 5, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 5, False), (9, 9, True), (9, 9, True)
    ]
