"""Corpus-wide counts of hashed phrases for blocks of documents.

Documents are dealt to blocks of a bounded size. Each block lists its distinct phrases
with their counts, one row for each, and Spark adds these up by phrase. A block knows
the count of a phrase that no other block has, so only shared phrases are sent back.
The rows moved grow in proportion to the corpus, and a phrase that holds a third of it
arrives once from each block, not once for each occurrence.

Blocks are dealt by id and text: copies under different ids spread over all blocks,
while rows repeated with id and text share one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebook.llm.words import find_words, slices

BLOCK_BYTES = 8 << 20
COUNTS = "block int, phrase long, count long"


def count_blocks(documents: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks of about block_bytes of text the documents make."""
    size = documents.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(1, -(-size // block_bytes))


def block_of(n: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")


def block_words(table: pa.Table, text: str, word_bytes: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all of a block's rows, and each row's first word."""
    hashes, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for batch in table.to_batches():
        for part in slices(batch, text):
            found = find_words(part.column(text), word_bytes, lower)
            hashes.append(found.hash)
            counts.append(np.diff(found.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def own_counts(block: int, hashes: np.ndarray, weights: np.ndarray | None = None) -> pa.Table:
    """A row for each distinct phrase of a block, with its occurrences or their weights' sum."""
    phrases, place = np.unique(hashes, return_inverse=True)
    counts = np.bincount(place, weights, minlength=len(phrases)).astype(np.int64)
    return pa.table(
        {"block": pa.array(np.full(len(phrases), block, np.int32)), "phrase": pa.array(phrases.view(np.int64)), "count": pa.array(counts)}
    )


def shared_counts(counts: DataFrame) -> DataFrame:
    """The corpus-wide counts of each block's phrases, where they differ from the block's own."""
    total = F.sum("count").over(Window.partitionBy("phrase"))
    return counts.withColumn("total", total).where("total > count").select("block", "phrase", F.col("total").alias("count"))


def corpus_counts(hashes: np.ndarray, shared: pa.Table, weights: np.ndarray | None = None) -> np.ndarray:
    """The corpus-wide count of each of a block's phrases, given what it shares with others."""
    phrases, place = np.unique(hashes, return_inverse=True)
    counts = np.bincount(place, weights, minlength=len(phrases)).astype(np.int64)
    if len(phrases) and shared.num_rows:
        wanted = shared["phrase"].to_numpy().view(np.uint64)
        at = np.minimum(np.searchsorted(phrases, wanted), len(phrases) - 1)
        same = phrases[at] == wanted
        counts[at[same]] = shared["count"].to_numpy()[same]
    return counts[place]
