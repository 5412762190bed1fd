"""Small document tables and plain word splitting for the tests.

All texts, credentials included, are made up for the tests.
"""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, id string, block long, n_words string, found string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def unspaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def passage(seed: int, n: int) -> str:
    """n invented words, the same for the same seed."""
    own = random.Random(seed)
    return " ".join("".join(own.choices("abcdeéßñ", k=own.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, short, long, repeated and nearly repeated texts."""
    base = passage(1, 120)
    words = base.split()
    return [
        None,
        "",
        " \t\n\x0b",
        "one",
        "One",
        "a b c",
        "a b c",
        base,
        base.upper().lower(),
        base.replace(" ", "\n"),
        " ".join([*words[:60], "changed", *words[61:]]),
        passage(2, 50) + " " + passage(1, 60),
        passage(3, 9000),
        "\n".join([passage(4, 12)] * 9),
        passage(5, 40) + " " + passage(5, 40),
        "ünï " * 30,
    ]


def documents(spark, texts, first_id: int = 0):
    """A documents table; some further columns bear names that operators use inside."""
    rows = [(first_id + i, text, f"host{i % 3}", "x", 7, "y", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
