"""Reports over the documents table against plain Python, on a small table with odd rows.

All texts, credentials included, are made up for the tests.
"""

import re
from collections import Counter
from hashlib import sha256
from math import log10
from zlib import crc32

import pytest

from quotebook.llm.decontamination import contamination_report
from quotebook.llm.language_model import held_out_scores
from quotebook.llm.licenses import license_report
from quotebook.llm.near_duplicates import near_duplicate_groups
from quotebook.llm.quality_rules import document_quality
from quotebook.llm.repeated_passages import repeated_passage_report
from quotebook.llm.secret_scans import secret_report
from tests.llm import test_decontamination, test_secret_scans
from tests.llm.samples import alphanumeric, documents, lower, odd_texts, passage, unspaced

TEXTS = [
    *odd_texts(),
    *test_secret_scans.TEXTS,
    "Free under the MIT License, or Apache License, Version 2; under the mit license again. CC-BY-NC",
    "# a | b\n# a | b\n\n" + passage(9, 40) + "\n# a | b",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(test_decontamination.ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def digest(text):
    return sha256(text.encode()).hexdigest()


def windows(words, n):
    return [tuple(words[k : k + n]) for k in range(len(words) - n + 1)]


def covered(words, n, seen):
    """The words inside windows that were seen more than once."""
    return {k + i for k, window in enumerate(windows(words, n)) if seen[window] > 1 for i in range(n)}


def by_id(report):
    rows = {row.doc_id: row for row in report.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return [rows[i] for i in range(len(TEXTS))]


def test_held_out_scores(spark, tables):
    tokens = [[*unspaced(lower(text)), None] for text in TEXTS]
    held_out = [crc32(str(i).encode()) % 7 == 2 for i in range(len(TEXTS))]
    counts = Counter(token for own, out in zip(tokens, held_out) if not out for token in own)
    for row, own, out in zip(by_id(held_out_scores(spark, tables)), tokens, held_out):
        known = sum(counts[token] > 0 for token in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out, len(own), known, counts.total())
        base = sum(log10((counts[token] + 1) / (counts.total() + len(counts) + 1)) for token in own)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_license_report(spark, tables):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for row, text in zip(by_id(license_report(spark, tables)), TEXTS):
        words = alphanumeric(text)
        found = [
            (k, k + len(phrase.split()) - 1, label)
            for phrase, label in phrases.items()
            for k, window in enumerate(windows(words, len(phrase.split())))
            if " ".join(window) == phrase
        ]
        labels = sorted({label for _, _, label in found})
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(found), ",".join(labels))
        assert row.first_word == min((a for a, _, _ in found), default=None)
        assert row.last_word == max((a for a, _, _ in found), default=None)
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_contamination_report(spark, tables):
    for row, text in zip(by_id(contamination_report(spark, tables)), TEXTS):
        n_words, n_hit, items = test_decontamination.expected(text, test_decontamination.ITEMS)
        assert tuple(row)[1:] == (n_words, n_hit, len(items), digest(",".join(items)), n_hit > 0)


def test_repeated_passage_report(spark, tables):
    words = [unspaced(text) for text in TEXTS]
    seen = Counter(window for own in words for window in windows(own, 35))
    for row, own in zip(by_id(repeated_passage_report(spark, tables)), words):
        gone = covered(own, 35, seen)
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        assert tuple(row)[1:] == (len(own), len(gone), digest(kept))


def test_document_quality(spark, tables):
    for row, text in zip(by_id(document_quality(spark, tables)), TEXTS):
        words = unspaced(text)
        lines = [line for line in (text or "").split("\n") if unspaced(line)]
        repeated = len(covered(words, 8, Counter(windows(words, 8))))
        counts = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_near_duplicate_groups(spark, tables):
    words = [unspaced(lower(text)) for text in TEXTS]
    sets = [set(windows(own, min(4, len(own)))) if own else set() for own in words]
    component = list(range(len(TEXTS)))
    for b in range(len(TEXTS)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    for i, row in enumerate(by_id(near_duplicate_groups(spark, tables))):
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[i]), component[i], component[i] == i)


def test_secret_report(spark, tables):
    for row, text in zip(by_id(secret_report(spark, tables)), TEXTS):
        found = test_secret_scans.expected(text)
        spelled = [f"{kind}:{start}:{end}" for kind, start, end in found]
        kinds = Counter(kind for kind, _, _ in found)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row.base_sha256 == digest(",".join(spelled))
        assert set(spelled) <= set(row.spans.split(","))
