import random

from quotebook.llm.licenses import NOTICES, PHRASES, scan_licenses
from tests.llm.samples import alphanumeric, documents, odd_texts, passage

TEXTS = [
    "Released under the MIT License. Under the MIT license!",
    "Apache License, Version 2.0 and CC BY-NC; cc by\nnc",
    "under the mit licenses",
    passage(1, 300) + "\n" + NOTICES["bsd"].upper().replace(" ", " * ") + "\n" + passage(2, 300),
    "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software",
    "of the to any a is this and " * 50,
]


def test_matches_brute_force(spark):
    texts = [*odd_texts(), *TEXTS]
    rows = scan_licenses(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = alphanumeric(texts[row.doc_id])
        found = sorted(
            (k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()
        )
        places = [k for k, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words),
            len(places),
            min(places, default=None),
            max(places, default=None),
        )
        assert row.base_labels == ",".join(sorted({label for _, label in found}))


def test_finds_reworded_and_buried_notices(spark):
    labels = {r.doc_id: (r.labels, r.score) for r in scan_licenses(documents(spark, TEXTS)).collect()}
    assert labels[0] == ("mit", 1.0) and labels[1] == ("apache-2,cc-by-nc", 1.0)
    assert labels[2] == ("", 0.0) and labels[5] == ("", 0.0)
    assert labels[3] == ("bsd", 1.0)
    assert labels[4][0] == "mit" and 0.8 <= labels[4][1] < 1


def test_neighbouring_licenses_are_told_apart(spark):
    texts = {
        "this work is licensed under the GNU General Public License version 2": "gpl-2",
        "this work is licensed under the GNU General Public License, version 3": "gpl-3",
        "this work is licensed under the GNU General Public License": "gpl-any",
    }
    for terms, label in {"": "", "-NonCommercial": "-nc", "-ShareAlike": "-sa", "-NoDerivatives": "-nd", "-NonCommercial-ShareAlike": "-nc-sa"}.items():
        texts[f"This work is licensed under a Creative Commons Attribution{terms} 4.0 International License."] = f"cc-by{label}"
    rows = scan_licenses(documents(spark, list(texts))).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(texts.values()))


def test_telling_words_count_only_in_their_place(spark):
    gpl = "This work is licensed under the GNU General Public License version 3."
    by = "This work is licensed under a Creative Commons Attribution 4.0 International License."
    lesser = "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."
    texts = {f"{gpl} See section 2 of version 2.": "gpl-3", f"{by} Noncommercial use is welcome.": "cc-by", lesser: "lgpl"}
    texts |= {f"{passage(1, n)} {gpl} {passage(2, 200)}": "gpl-3" for n in range(40, 130)}
    texts[f"{gpl} {passage(3, 60)} {gpl.replace('3', '2')}"] = "gpl-2,gpl-3"
    rows = scan_licenses(documents(spark, list(texts))).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(texts.values()))


def test_matches_every_block_of_random_texts(spark):
    """Invented texts of notice words in random order, against a comparison of every block with every notice."""
    own, phrases = random.Random(4), {"one": "a b c d e f g h", "two": "c d e f i j", "three": "k l a b"}
    texts = [" ".join(own.choices("abcdefghijklxyz", k=own.randint(0, 120))) for _ in range(400)]
    expected = []
    for text in texts:
        found, words = set(), text.split()
        for label, notice in phrases.items():
            asked, n = set(notice.split()), len(notice.split())
            blocks = (set(words[i : i + 2 * n]) for i in range(len(words)))
            found |= {label for block in blocks if 100 * len(block & asked) >= 80 * n}
        expected.append(",".join(sorted(found)))
    rows = scan_licenses(documents(spark, texts), notices=phrases).collect()
    assert [r.labels for r in sorted(rows)] == expected and len(set(expected)) > 3


def test_long_and_spread_notices_are_found_at_every_place(spark):
    long = " ".join(f"word{i}" for i in range(100))
    spread = " ".join(f"{w} x{i}" for i, w in enumerate(long.split()))
    texts = [" ".join(["y"] * n + [spread] + ["y"] * 300) for n in range(0, 400, 25)]
    rows = scan_licenses(documents(spark, texts), notices={"long": long}).collect()
    assert [(r.labels, r.score) for r in rows] == [("long", 1.0)] * len(texts)


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
