from collections import Counter

from quotebook.llm.quality_rules import judge_quality, keep_good_documents, remove_boilerplate_lines
from tests.llm.samples import documents, odd_texts, passage, unspaced


def test_measures_match_brute_force(spark):
    texts = [*odd_texts(), "#*$%&|<> x\n\nx\nx \nx", "a b c d e f g h " * 3, "a a a a a a a a a"]
    rows = judge_quality(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        words, covered = unspaced(text), set()
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        for k in range(len(words) - 7):
            covered |= set(range(k, k + 8)) if seen[tuple(words[k : k + 8])] > 1 else set()
        lines = [x for x in text.split("\n") if unspaced(x)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words),
            sum(map(len, words)),
            sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)),
            len(covered),
            failed,
        ), row.doc_id
        assert row.kept == (not failed)


def test_boilerplate_goes_and_copies_stay(spark):
    menu = [passage(30 + i, 12) for i in range(3)]
    boilerplate = [menu[i % 3] + "\n" + menu[(i + 1) % 3] + f"\n{passage(100 + i, 3)}\n" + menu[(i + 2) % 3] for i in range(180)]
    copies = ["\n".join(passage(40 + k, 15) for k in range(4))] * 80
    rows = documents(spark, boilerplate + copies + [passage(50, 40)]).selectExpr("* EXCEPT (source)", "'one' AS source")
    kept = {r.doc_id for r in keep_good_documents(rows).collect()}
    assert kept == set(range(180, 261))
    assert keep_good_documents(rows).columns == rows.columns


def test_fixed_blocks_of_lines_are_boilerplate(spark):
    head, foot = [passage(30 + i, 12) for i in range(3)], [passage(40 + i, 12) for i in range(2)]
    texts = ["\n".join([*head, passage(100 + i, 60 if i < 60 else 4), *foot]) for i in range(70)]
    kept = keep_good_documents(documents(spark, texts).selectExpr("* EXCEPT (source)", "'one' AS source"))
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_copies_neither_make_nor_hide_boilerplate(spark):
    menu, words = passage(30, 30), passage(31, 120).split()
    pages = [f"{menu}\n{passage(100 + i, 40 if i < 59 else 3)}" for i in range(60)]
    lines = [" ".join(words[k : k + 20]) for k in range(0, 120, 20)]
    copies = ["\n".join([menu, *lines])] * 500
    near = ["\n".join([menu, *lines[:-1], f"{lines[-1]} {passage(1000 + i, 1)}"]) for i in range(200)]
    rows = documents(spark, pages + copies + near).selectExpr("* EXCEPT (source)", "'one' AS source")
    assert {r.doc_id for r in keep_good_documents(rows).collect()} == set(range(760)) - {59}


def test_boilerplate_lines_are_removed(spark):
    own = [f"{passage(200 + i, 30)}\n\n{passage(500 + i, 30)}" for i in range(60)]
    texts = [x.replace("\n\n", f"\n\n Read {i} Comments\n") for i, x in enumerate(own)]
    texts += [f"read 7 comments\n{passage(900, 1)}", None, "", passage(901, 5)]
    rows = documents(spark, texts).selectExpr("nullif(doc_id, 0) AS doc_id", "* EXCEPT (doc_id, source)", "'one' AS source")
    left = remove_boilerplate_lines(rows)
    assert left.columns == rows.columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        None: texts[0], **dict(enumerate(own[1:], 1)), 61: None, 62: "", 63: texts[63]
    }


def test_empty_table(spark):
    assert judge_quality(documents(spark, [])).count() == 0
    assert remove_boilerplate_lines(documents(spark, [])).count() == 0


def test_near_copies_are_recognised(spark):
    """Lines of two documents count as recurring here, so only a pair taken for two documents loses any."""
    pairs = []
    for i in range(300):
        lines = [passage(10_000 + 10 * i + k, 20) for k in range(6)]
        changed = [*lines[:2], f"{passage(i, 1)} {lines[2]}", f"{lines[3]} {passage(i + 1, 1)}", *lines[4:]]
        pairs += ["\n".join(lines), "\n".join(changed)]
    left = remove_boilerplate_lines(documents(spark, pairs).selectExpr("* EXCEPT (source)", "'one' AS source"), line_documents=2)
    whole = sum(r.text == pairs[r.doc_id] for r in left.collect()) / len(pairs)
    assert whole >= 0.9, whole
