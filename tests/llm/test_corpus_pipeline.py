"""All texts and credentials are made up for the tests."""

import os

import pytest

import corpus_pipeline
from tests.llm.samples import documents, passage

LEAK = passage(70, 25)


@pytest.fixture()
def tables(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    same = passage(60, 90)
    texts = [same, same, same + " more", passage(61, 50) + " " + LEAK, "too short", None, passage(62, 60) + " token=abcdefgh1234 end"]
    rows = documents(spark, texts)
    rows = rows.union(rows.where("doc_id = 6")).union(rows.where("doc_id = 6").selectExpr("NULL", "* EXCEPT (doc_id)"))
    rows.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("x", LEAK)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        left.append(sorted({-1 if r.doc_id is None else r.doc_id for r in docs.collect()}))
    assert left[0] == [-1, 0, 1, 2, 3, 6]
    assert len(left[1]) == 3 and 3 in left[1] and len({0, 1, 2} & set(left[1])) == 1
    assert left[2] == left[3] == [i for i in left[1] if i != 3]
    assert [r.text for r in docs.collect() if "end" in r.text] == [passage(62, 60) + " [secret] end"]


def test_boilerplate_lines_do_not_reach_later_stages(spark):
    own = [passage(200 + i, 40) for i in range(60)]
    docs = documents(spark, [f"{passage(80, 10)}\n{x}" for x in own]).selectExpr("* EXCEPT (source)", "'one' AS source")
    kept = corpus_pipeline.drop_poor_documents(spark, docs, "")
    assert {r.doc_id: r.text for r in kept.collect()} == dict(enumerate(own))


def test_run_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert len(packed) == 2 and {r.sequence_id for r in packed} == {0}
