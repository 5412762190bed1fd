"""Substring deduplication: remove long passages that occur more than once.

Seed and extend. Winnowing picks seeds of a few words so that every passage of the
threshold length holds one, the same one wherever the passage stands. Seeds that
occur only once in the corpus end there. Around each of the others the match is
extended to both sides up to the threshold, and what occurs only once goes again.
Adjoining and overlapping survivors make up the maximal repeats.
"""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.blocks import (
    BLOCK_BYTES,
    COUNTS,
    block_of,
    block_words,
    corpus_counts,
    count_blocks,
    own_counts,
    shared_counts,
)
from quotebook.llm.words import UNSPACED, phrase_hashes, text_buffer

MIN_WORDS = 35
SEED_WORDS = 12
_NONE = np.uint64(2**64 - 1)


def _slide(best: np.ufunc, x: np.ndarray, n: int) -> np.ndarray:
    """The least or largest of each n consecutive values."""
    size = 1
    while 2 * size <= n:
        x = best(x[:-size], x[size:])
        size *= 2
    return best(x[: -(n - size)], x[n - size :]) if n > size else x


class _Seeds(NamedTuple):
    grams: np.ndarray  # the seed-sized phrase from each word on
    least: np.ndarray  # the least of them in each window; 0 for windows that leave a document
    at: np.ndarray  # the words at which seeds start


def _seeds(words: np.ndarray, first: np.ndarray, size: int, seed: int) -> _Seeds:
    if len(words) < size:
        return _Seeds(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))
    grams, choices = phrase_hashes(words, seed), size - seed + 1
    least = _slide(np.minimum, grams, choices)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least[row[: len(least)] != row[size - 1 :]] = 0
    chosen = _slide(np.maximum, np.pad(least, choices - 1), choices)
    return _Seeds(grams, least, np.flatnonzero((chosen == grams) & (chosen > 0)))


def _extended(words: np.ndarray, seeds: _Seeds, often: np.ndarray, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows around seeds that occur more than once; often counts each seed."""
    if not len(seeds.least):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    live = np.full(len(seeds.grams), _NONE)
    again = seeds.at[often > 1]
    live[again] = seeds.grams[again]
    start = np.flatnonzero((seeds.least > 0) & (_slide(np.minimum, live, size - seed + 1) == seeds.least))
    return start, phrase_hashes(words, size)[start]


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each document without the words of passages that also start elsewhere.

    Returns one row for each input row: the id, n_words, n_removed and kept_text, the
    remaining words joined by single spaces. A word goes if min_words consecutive
    words around it also start at another place, in the same document or any other;
    every copy goes, and places are judged on the input. Words are runs without white
    space. NULL and short texts lose nothing; repeated rows repeat each other.
    Windows are compared by 64-bit hashes.
    """
    n = count_blocks(documents, text_column, block_bytes)
    rows = documents.select(
        block_of(n, id_column, text_column).alias("block"), F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )

    def count_seeds(table: pa.Table) -> pa.Table:
        seeds = _seeds(*block_words(table, "text", UNSPACED, lower=False), min_words, seed_words)
        return own_counts(table["block"][0].as_py(), seeds.grams[seeds.at])

    def extend(words: np.ndarray, first: np.ndarray, shared: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        seeds = _seeds(words, first, min_words, seed_words)
        return _extended(words, seeds, corpus_counts(seeds.grams[seeds.at], shared), min_words, seed_words)

    def count_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        _, hashes = extend(*block_words(table, "text", UNSPACED, lower=False), shared)
        return own_counts(table["block"][0].as_py(), hashes)

    def remove(table: pa.Table, shared: pa.Table) -> pa.Table:
        words, first = block_words(table, "text", UNSPACED, lower=False)
        start, hashes = extend(words, first, shared)
        start = start[corpus_counts(hashes, shared) > 1]
        change = np.zeros(len(words) + 1, np.int64)
        change[start] += 1
        change[start + min_words] -= 1
        keep = np.cumsum(change[:-1]) == 0
        kept, texts, i = [], [], 0
        for column in table["text"].chunks:
            data, offsets = text_buffer(column)
            for a, b in zip(offsets, offsets[1:]):
                own = keep[first[i] : first[i + 1]]
                texts.append(b" ".join(compress(data[a:b].tobytes().split(), own)))
                kept.append(int(own.sum()))
                i += 1
        sizes = np.diff(first)
        return pa.table(
            {
                "id": table["id"],
                "n_words": pa.array(sizes),
                "n_removed": pa.array(sizes - np.array(kept, np.int64)),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )

    by_block = rows.groupBy("block")
    seeds = shared_counts(by_block.applyInArrow(count_seeds, COUNTS))
    windows = shared_counts(by_block.cogroup(seeds.groupBy("block")).applyInArrow(count_windows, COUNTS))
    id_type = documents.schema[id_column].dataType.simpleString()
    return (
        by_block.cogroup(seeds.unionByName(windows).groupBy("block"))
        .applyInArrow(remove, f"id {id_type}, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_column)
    )


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document loses to repeated passages, and the digest of the rest."""
    return remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
