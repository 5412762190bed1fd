import pytest

from quotebook.llm.decontamination import find_benchmark_passages
from tests.llm.samples import alphanumeric, documents, odd_texts, passage

ITEMS = [
    ("a", passage(1, 30)),
    ("b", passage(1, 14)),
    ("c", "B C"),
    ("d", None),
    ("e", "?!"),
    ("b", passage(1, 14)),
    ("f", "ünï, " * 11),
    (None, passage(3, 10)),
]


def expected(text, items):
    words, hit, ids = alphanumeric(text), set(), set()
    for item, item_text in items:
        own = alphanumeric(item_text)
        n = min(10, len(own))
        windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k : k + n]) in windows:
                hit |= set(range(k, k + n))
                ids |= {item} - {None}
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_matches_brute_force(spark, slice_bytes):
    texts = odd_texts()
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = find_benchmark_passages(documents(spark, texts), benchmark, slice_bytes=slice_bytes).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:] == expected(texts[row.doc_id], ITEMS), row.doc_id


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert {r.n_hit for r in find_benchmark_passages(documents(spark, odd_texts()), benchmark).collect()} == {0}
    some = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert find_benchmark_passages(documents(spark, []), some).count() == 0
