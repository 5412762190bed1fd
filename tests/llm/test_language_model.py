from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql import functions as F

from quotebook.llm.language_model import SMOOTHING, score_documents
from tests.llm.samples import documents, lower, odd_texts, unspaced


def chance(counts, n_train, n_kinds, history, word):
    """Smoothed from the longest history down, as the counts of tuples give it."""
    if not history:
        return (counts[(word,)] + 1) / (n_train + n_kinds + 1)
    rest = chance(counts, n_train, n_kinds, history[1:], word)
    seen = counts[("</s>",)] if history == ("<s>",) else counts[history]
    return (counts[(*history, word)] + SMOOTHING * rest) / (seen + SMOOTHING)


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 1 << 20), (2, 700), (3, 5000), (1, 5000)])
def test_matches_brute_force(spark, order, block_bytes):
    texts = odd_texts()
    tokens = [["<s>", *unspaced(lower(t)), "</s>"] for t in texts]
    counts = Counter(
        tuple(t[k : k + n]) for i, t in enumerate(tokens) if i % 4 for n in range(1, order + 1) for k in range(len(t) - n + 1)
    )
    del counts[("<s>",)]
    n_train, n_kinds = (f(c for k, c in counts.items() if len(k) == 1) for f in (sum, lambda x: len(list(x))))
    rows = score_documents(documents(spark, texts), F.col("doc_id") % 4 != 0, order=order, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(own) - 1, n_train)
        assert row.n_known == sum(counts[(w,)] > 0 for w in own[1:])
        assert row.base_score == pytest.approx(sum(log10(chance(counts, n_train, n_kinds, (), w)) for w in own[1:]))
        score = sum(
            log10(chance(counts, n_train, n_kinds, tuple(own[max(0, k - order + 1) : k]), own[k])) for k in range(1, len(own))
        )
        assert row.score == pytest.approx(score), row.doc_id


def test_untrained_and_empty(spark):
    rows = score_documents(documents(spark, [None, "a b"]), F.lit(False)).collect()
    assert {r.score for r in rows} == {0.0} and {r.n_known for r in rows} == {0}
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0


def bytes_written(plan):
    """What the exchanges of an executed plan wrote, each counted once."""
    name, total = plan.getClass().getSimpleName(), 0
    if name == "AdaptiveSparkPlanExec":
        return bytes_written(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return bytes_written(plan.plan())
    if name == "ReusedExchangeExec":
        return 0
    if name == "ShuffleExchangeExec":
        total = plan.metrics().apply("shuffleBytesWritten").value()
    children = plan.children()
    return total + sum(bytes_written(children.apply(i)) for i in range(children.size()))


def test_counts_take_little_room(spark):
    """Made-up texts in which most pairs of words are new: the worst case for counts of pairs."""
    draw = Random(5)
    texts = [" ".join(f"w{int(draw.paretovariate(0.4)) % 50_000}" for _ in range(1000)) for _ in range(300)]
    scores = score_documents(documents(spark, texts), F.col("doc_id") % 7 != 2, block_bytes=1 << 18)
    assert len(scores.collect()) == len(texts)
    written = bytes_written(scores._jdf.queryExecution().executedPlan())
    n_words = 1000 * len(texts)
    assert 0 < written < 7 * n_words
