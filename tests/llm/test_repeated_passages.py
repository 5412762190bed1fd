from collections import Counter

import pytest

from quotebook.llm.repeated_passages import remove_repeated_passages
from tests.llm.samples import documents, odd_texts, passage, unspaced


@pytest.mark.parametrize(("block_bytes", "min_words", "seed_words"), [(1 << 20, 35, 12), (500, 35, 12), (2000, 20, 20)])
def test_matches_brute_force(spark, block_bytes, min_words, seed_words):
    texts = [*odd_texts(), passage(7, 34), passage(7, 34), passage(8, 35), passage(8, 35) + " more"]
    words = [unspaced(t) for t in texts]
    seen = Counter(tuple(w[k : k + min_words]) for w in words for k in range(len(w) - min_words + 1))
    rows = remove_repeated_passages(
        documents(spark, texts), block_bytes=block_bytes, min_words=min_words, seed_words=seed_words
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        gone = {
            k + i for k in range(len(own) - min_words + 1) if seen[tuple(own[k : k + min_words])] > 1 for i in range(min_words)
        }
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(own), len(gone), kept), row.doc_id


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
