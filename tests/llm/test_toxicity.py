"""The marked words stand in for insults; all texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from quotebook.llm import toxicity
from quotebook.llm.toxicity import score_toxicity
from tests.llm.samples import documents, odd_texts

CALM = [f"calm{i}" for i in range(300)]


def texts(n):
    own = random.Random(1)
    for i in range(n):
        words = own.choices(CALM, k=own.randint(5, 80))
        if i % 4 == 0:
            words[own.randrange(len(words))] = own.choice(["vilething", "vilethings", "nastyword"])
        yield " ".join(words)


def test_learns_from_part_and_finds_the_rest(spark):
    rows = documents(spark, [*texts(1200), *odd_texts()])
    labels = rows.where("doc_id < 1200").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scored = score_toxicity(rows, labels, F.col("doc_id") % 3 != 0, steps=150).collect()
    assert len(scored) == 1200 + len(odd_texts())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    held_out = [r for r in scored if r.doc_id < 1200 and r.doc_id % 3 == 0]
    right = sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out)
    assert right >= 0.95 * len(held_out)


def test_without_labels_and_empty(spark):
    none = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(documents(spark, odd_texts()), none, F.lit(True)).collect()} == {0.0}
    assert score_toxicity(documents(spark, []), none, F.lit(True)).count() == 0


def test_learns_from_a_few_hundred_texts(spark):
    rows = documents(spark, list(texts(500)))
    labels = rows.where("doc_id < 250").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scored = score_toxicity(rows, labels, F.lit(True)).where("doc_id >= 250").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in scored) >= 0.95 * len(scored)


def test_repeated_ids_do_not_enlarge_the_training_rows(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda known, *rest: seen.append(known.count()))
    rows = documents(spark, ["a b", "c d"]).union(documents(spark, ["a b"] * 50).selectExpr("0L AS doc_id", "* EXCEPT (doc_id)"))
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    assert score_toxicity(rows, labels, F.lit(True)).count() == 52
    assert seen == [2]


def test_training_texts_are_bounded_by_size_and_never_cut(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda known, *rest: seen.extend(r.text for r in known.collect()))
    own = ["word " * 20] * 50 + ["long " * 10_000, None]
    labels = spark.createDataFrame([(i, i % 2) for i in range(52)], "doc_id long, toxic int")
    score_toxicity(documents(spark, own), labels, F.lit(True), training_bytes=3200).count()
    assert set(seen) - {None} == {own[0]} and len([x for x in seen if x]) == 32
