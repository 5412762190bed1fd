"""Resampling documents towards a target distribution.

Texts are described by their runs of words, hashed into buckets by CRC-32. A document
weighs the more, the more its buckets are common in the target and rare in the corpus.
Noise drawn from the document's id is added to its weight; taking the highest sums is
the same as drawing documents without replacement by importance.

CRC-32 can go on from the state after a word, so a pair needs only its second word. The
states of frequent words and pairs are worked out once and sent to all tasks, where whole
arrays of words look them up. All others, the tail, are computed where they occur. Which
phrases count as frequent decides on speed alone: every phrase gets its exact bucket.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.words import ALPHANUMERIC, Words, find_words, phrase_hashes, slices

BUCKETS = 10_000
#: Phrases whose states are sent to all tasks, 12 bytes each.
FREQUENT_PHRASES = 50_000
#: A phrase is considered frequent if it makes up this share of some megabyte of text.
FREQUENT_SHARE = 1 / 20_000
SEED = 2024

Known = tuple[np.ndarray, np.ndarray]
_NONE_KNOWN: Known = (np.empty(0, np.uint64), np.empty(0, np.uint32))


def _phrases(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and the last words of all runs of n words that stay in their row."""
    row = words.row()
    inside = row[: len(row) - n + 1] == row[n - 1 :]
    return phrase_hashes(words.hash, n)[inside], np.flatnonzero(inside) + n - 1


def _states(words: Words, longest: int, known: Known) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each number of words up to longest: the phrases' hashes, CRC-32 states and last words."""
    data = words.data.tobytes()
    shorter = np.zeros(len(words.hash), np.uint32)
    for n in range(1, longest + 1):
        if len(words.hash) < n:
            return
        hashes, last = _phrases(words, n)
        distinct, one, place = np.unique(hashes, return_index=True, return_inverse=True)
        found = np.searchsorted(known[0], distinct)
        found[found == len(known[0])] = 0
        seen = known[0][found] == distinct if len(known[0]) else np.zeros(len(distinct), bool)
        states = np.zeros(len(distinct), np.uint32)
        states[seen] = known[1][found[seen]]
        tail = np.flatnonzero(~seen)
        at = last[one[tail]]
        space = b" " if n > 1 else b""
        states[tail] = [
            zlib.crc32(space + data[a:b], before)
            for a, b, before in zip(words.start[at].tolist(), words.end[at].tolist(), shorter[at - 1].tolist())
        ] if n > 1 else [zlib.crc32(data[a:b]) for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
        own = states[place]
        yield hashes, own, last
        shorter = np.zeros(len(words.hash), np.uint32)
        shorter[last] = own


def frequent_states(texts: DataFrame, longest: int, size: int = FREQUENT_PHRASES) -> Known:
    """Hashes and CRC-32 states of the most frequent phrases of a text column, by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), ALPHANUMERIC, lower=True)
                for hashes, states, _ in _states(words, longest, _NONE_KNOWN):
                    distinct, one, counts = np.unique(hashes, return_index=True, return_counts=True)
                    often = counts > max(1, len(hashes) * FREQUENT_SHARE)
                    yield pa.record_batch(
                        {
                            "hash": pa.array(distinct[often].view(np.int64)),
                            "state": pa.array(states[one[often]].astype(np.int64)),
                            "n": pa.array(counts[often]),
                        }
                    )

    top = (
        texts.mapInArrow(count, "hash long, state long, n long")
        .groupBy("hash", "state")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "hash")
        .limit(size)
        .select("hash", "state")
        .toArrow()
    )
    hashes, states = top["hash"].to_numpy().view(np.uint64), top["state"].to_numpy().astype(np.uint32)
    order = np.argsort(hashes)
    return hashes[order], states[order]


def bucket_totals(texts: DataFrame, longest: int, buckets: int, known: Known) -> np.ndarray:
    """How many phrases of a text column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), ALPHANUMERIC, lower=True)
                for _, states, _ in _states(words, longest, known):
                    totals += np.bincount(states % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(totals[used])})

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one phrase of each bucket adds to a weight: 1000 times the log ratio of its smoothed shares, floored."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weigh_documents(documents: DataFrame, longest: int, gains: np.ndarray, known: Known) -> DataFrame:
    """id, n_words, n_features and weight for each row of id and text."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), ALPHANUMERIC, lower=True)
                row, n = words.row(), part.num_rows
                features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64)
                for _, states, last in _states(words, longest, known):
                    features += np.bincount(row[last], minlength=n)
                    np.add.at(weight, row[last], gains[states % np.uint32(len(gains))])
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "n_words": pa.array(np.diff(words.first)),
                        "n_features": pa.array(features),
                        "weight": pa.array(weight),
                    }
                )

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(id_column: str, seed: int) -> Column:
    """1000 times a standard Gumbel number, floored, drawn from the SHA-256 of seed and id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    drawn = F.conv(F.left(F.sha2(text.cast("binary"), 256), F.lit(8)), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + F.lit(0.5)) / F.lit(4294967296.0))))


def first_rows(rows: DataFrame, share_percent: int, order: list[Column]) -> DataFrame:
    """All rows; the first share of them in the given order have their rank, from 1, the others NULL.

    Rows are sorted across tasks by range. A row's rank is its place in its own task plus
    the rows of the tasks before it, so no task sees more than its range.
    """
    sorted_rows = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .checkpoint()
    )
    # monotonically_increasing_id holds the task above bit 33 and the row's place below
    task = F.shiftright("place", 33)
    before, offsets = 0, []
    for part, n in sorted(sorted_rows.groupBy(task).count().collect()):
        offsets.append((part, before))
        before += n
    drawn = before * share_percent // 100
    offsets = [(part, start) for part, start in offsets if start < drawn]
    if not offsets:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    starts = rows.sparkSession.createDataFrame(offsets, "task long, start long")
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (
        sorted_rows.withColumn("task", task)
        .join(starts, "task", "left")
        .withColumn("rank", F.when(rank <= drawn, rank))
        .select(*rows.columns, "rank")
    )


def resample_towards(
    documents: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = 2,
    buckets: int = BUCKETS,
    share_percent: int = 10,
    least_words: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Draw documents so that their phrases are distributed like those of target, which has the same text column.

    Phrases are runs of 1 to longest words. Returns one row for each document: the id,
    n_features (its phrases), weight, score (weight and noise) and rank (1 for the first
    drawn; NULL if not drawn). share_percent of the documents with at least least_words
    words are drawn, ties going to the smaller id. NULL texts have no words and weigh 0.
    An empty target only evens out which buckets are rare in the corpus.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = target.select(F.col(text_column).alias("text"))
    known = frequent_states(rows.select("text").unionAll(wanted), longest)
    gains = bucket_gains(
        bucket_totals(rows.select("text"), longest, buckets, known), bucket_totals(wanted, longest, buckets, known)
    )
    scored = (
        weigh_documents(rows, longest, gains, known)
        .withColumn("score", F.col("weight") + gumbel_noise("id", seed))
        .checkpoint()
    )
    # the row's number parts copies of one id, which would otherwise all go to one task
    order = [F.desc("score"), F.col("id"), F.col("row")]
    eligible = scored.where(F.col("n_words") >= least_words).withColumn("row", F.monotonically_increasing_id())
    ranked = first_rows(eligible, share_percent, order).drop("row")
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like those of the benchmark."""
    documents, benchmark = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample_towards(documents, benchmark, longest=1)
