"""All credentials here are made up for the tests."""

import re

from quotebook.llm.secret_scans import mask_secrets, scan_secrets
from tests.llm.samples import documents, odd_texts, passage

HEX = "0123456789abcdef" * 2
TEXTS = [
    f'é password = "{HEX}" x',
    "token: secret: abcdefghij api-key=12345678 APIKEY='abcd.efgh'",
    "AKIAAKIA AKIA0123456789AB AKIA0123456789A",
    f"{HEX}{HEX}g{HEX} {HEX[:31]}",
    "say ghp_" + "Ab1" * 12 + " now",
]
ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_matches_brute_force(spark):
    texts = [*odd_texts(), *TEXTS]
    rows = scan_secrets(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(x.kind, x.start, x.end) for x in row.base] == expected(texts[row.doc_id]), row.doc_id
    assert [x.kind for x in rows[-1].secrets] == ["prefixed"] or any(
        [x.kind for x in r.secrets] == ["prefixed"] for r in rows
    )


def test_widely_copied_values_are_examples(spark):
    rows = documents(spark, [f"{passage(i, 5)} token={'k' * 20} then secret={i}{'z' * 12} end" for i in range(12)])
    rows = rows.selectExpr("* EXCEPT (source)", "concat('owner', doc_id) AS source")
    for row in scan_secrets(rows).collect():
        assert [x.live for x in row.secrets] == [False, True]
    masked = mask_secrets(rows)
    assert masked.columns == rows.columns
    assert {r.text.split(" ", 5)[5] for r in masked.collect()} == {"[example] then [secret] end"}


def test_repositories_count_where_several_owners_share_a_value(spark):
    values = ["a" * 20, "b" * 20, "c" * 20]  # one owner, two owners in many repositories, two owners in two
    rows = [(i, f"token={values[0]}", "one") for i in range(30)]
    rows += [(100 + i, f"token={values[1]}", f"host{i % 2}") for i in range(30)]
    rows += [(200 + i, f"token={values[2]}", f"host{i}") for i in range(2)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id // 100, x.live) for r in found for x in r.secrets} == {(0, True), (1, False), (2, True)}


def test_masks_overlaps_once_and_keeps_the_rest(spark):
    texts = [*odd_texts(), f'é password = "{HEX}" x']
    masked = {r.doc_id: r.text for r in mask_secrets(documents(spark, texts)).collect()}
    assert masked == {**dict(enumerate(texts)), len(texts) - 1: 'é [secret]" x'}
    assert mask_secrets(documents(spark, [])).count() == 0
