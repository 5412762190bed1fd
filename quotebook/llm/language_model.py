"""Language-model scoring with a weighted backoff automaton.

States are the phrases seen in training that are one word shorter than the longest
n-gram. A state has an arc for every word seen after it and a failure arc to the
state that remembers one word less; the state that remembers nothing has an arc for
every word. One traversal from left to right carries the state, follows failure arcs
until the next word has an arc, and adds up the log-probabilities on the way.

Arc weights are smoothed towards the next shorter phrase h' of the history h:
p(w | h) = (c(h w) + k p(w | h')) / (c(h) + k). The failure arc of h weighs
k / (c(h) + k). Words alone have p(w) = (c(w) + 1) / (N + V + 1), for N training
tokens of V kinds, which leaves room for one unknown word.

The automaton is never built as a whole: each block of documents asks for the counts
of its own phrases and gets the states and arcs that its traversals can meet. A block
asks with a list of phrases for each range of their hashes. Spark brings the lists of a
range together, and each is answered with its totals alone, in the order asked. No list
is empty, so there are never more lists than phrases, and what is moved grows in
proportion to the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.blocks import BLOCK_BYTES, block_of, block_words, count_blocks
from quotebook.llm.words import UNSPACED, phrase_hashes

ORDER = 2
#: How many occurrences of a history weigh as much as the shorter one; 100 to 500 suit unseen texts best.
SMOOTHING = 100.0
#: How many blocks' worth of phrases one task adds up at a time.
RANGE_BLOCKS = 2
_START, _END = np.uint64(1), np.uint64(2)


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All rows' words with a start mark before and an end mark after each row; where rows begin."""
    words, first = block_words(table, "text", UNSPACED, lower=True)
    ends = first[1:] + 2 * np.arange(1, len(first)) - 1
    tokens = np.zeros(len(words) + 2 * (len(first) - 1), np.uint64)
    marks = np.zeros(len(tokens), bool)
    starts = np.concatenate([[0], ends + 1])
    marks[starts[:-1]] = marks[ends] = True
    tokens[~marks] = words
    tokens[starts[:-1]], tokens[ends] = _START, _END
    return tokens, starts


def _phrases(tokens: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The last words and the hashes of all n-grams that stay in their row."""
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    last = np.arange(n - 1, len(tokens))
    inside = row[: len(last)] == row[n - 1 :] if n > 1 else tokens != _START
    return last[inside], phrase_hashes(tokens, n)[inside]


def _traverse(order: int, seen: list[list[bool]], arcs: list[list[float]], failures: list[list[float]]) -> float:
    """Carry the state through one text and add up the weights of the arcs taken.

    seen, arcs and failures have for each number n of remembered words, and each token,
    whether the state has an arc for it, that arc's weight, and the failure arc's weight.
    """
    total, state = 0.0, min(1, order - 1)
    for t in range(len(arcs[0])):
        while not seen[state][t]:
            total += failures[state][t]
            state -= 1
        total += arcs[state][t]
        state = min(state + 1, order - 1)
    return total


def _lists(first: np.ndarray, values: np.ndarray) -> pa.Array:
    """The values from each place in first to the next one."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def _values(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


class _Phrases(NamedTuple):
    """A block's distinct phrases by range of hashes, then by occurrences in training.

    Sorted like this, long runs of equal counts take next to no room when they are moved.
    """

    hash: np.ndarray
    count: np.ndarray
    range: np.ndarray
    place: np.ndarray  # where each occurrence's phrase stands


def _distinct(hashes: np.ndarray, taught: np.ndarray, n_ranges: int) -> _Phrases:
    phrases, place = np.unique(hashes, return_inverse=True)
    counts = np.bincount(place, taught, minlength=len(phrases)).astype(np.int64)
    ranges = ((phrases >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int32)
    order = np.lexsort((counts, ranges))
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    return _Phrases(phrases[order], counts[order], ranges, moved[place])


def _own_counts(block: int, length: int, phrases: _Phrases) -> pa.Table:
    """A row for each range in which the block has phrases."""
    ranges, first = np.unique(phrases.range, return_index=True)
    first = np.append(first, len(phrases.range))
    return pa.table(
        {
            "block": pa.array(np.full(len(ranges), block, np.int32)),
            "length": pa.array(np.full(len(ranges), length, np.int32)),
            "range": pa.array(ranges),
            "phrases": _lists(first, phrases.hash.view(np.int64)),
            "counts": _lists(first, phrases.count),
        }
    )


def _add_up(table: pa.Table) -> pa.Table:
    """The corpus-wide counts of each block's phrases in one range, in the block's order.

    The first row also has the range's number of occurrences and of phrases seen in training.
    """
    kinds, place = np.unique(_values(table["phrases"]), return_inverse=True)
    totals = np.bincount(place, _values(table["counts"]), minlength=len(kinds)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(table["phrases"]).to_numpy())])
    others = [0] * (table.num_rows - 1)
    return pa.table(
        {
            "block": table["block"],
            "length": table["length"],
            "range": table["range"],
            "totals": _lists(first, totals[place]),
            "occurrences": pa.array([int(totals.sum()), *others]),
            "kinds": pa.array([int((totals > 0).sum()), *others]),
        }
    )


def score_documents(
    documents: DataFrame,
    in_training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = ORDER,
    smoothing: float = SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each document's log10 probability under a model of the documents in training.

    Returns one row for each input row: the id, in_training, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (from words alone) and score. Tokens
    are runs without white space, with A to Z as a to z, and one end mark for each
    text. NULL and empty texts have the end mark alone. Without any training text all
    tokens are equally unknown.
    """
    n = count_blocks(documents, text_column, block_bytes)
    rows = documents.select(
        block_of(n, id_column, text_column).alias("block"),
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.coalesce(in_training, F.lit(False)).alias("in_training"),
    )

    n_ranges = -(-n // RANGE_BLOCKS)

    def count(table: pa.Table) -> pa.Table:
        tokens, starts = _tokens(table)
        taught = np.repeat(table["in_training"].to_numpy(), np.diff(starts))
        phrases = ((k, *_phrases(tokens, starts, k)) for k in range(1, order + 1))
        block = table["block"][0].as_py()
        return pa.concat_tables([_own_counts(block, k, _distinct(hashes, taught[last], n_ranges)) for k, last, hashes in phrases])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, starts = _tokens(table)
        taught = np.repeat(table["in_training"].to_numpy(), np.diff(starts))
        n_train, n_kinds = answers["n_train"][0].as_py(), answers["n_kinds"][0].as_py()
        counts = []
        for k in range(1, order + 1):
            last, hashes = _phrases(tokens, starts, k)
            own = np.zeros(len(tokens), np.int64)
            totals = _values(answers.filter(pc.equal(answers["length"], k)).sort_by("range")["totals"])
            own[last] = totals[_distinct(hashes, taught[last], n_ranges).place]
            counts.append(own)
        # a start mark precedes as many texts as end marks follow
        ends = counts[0][starts[1:] - 1]
        history = counts[0].copy()
        history[starts[:-1]] = ends
        chance = [(counts[0] + 1) / (n_train + n_kinds + 1)]
        seen, failures = [np.ones(len(tokens), bool)], [np.zeros(len(tokens))]
        for k in range(1, order):
            before = np.concatenate([[0], (history if k == 1 else counts[k - 1])[:-1]])
            chance.append((counts[k] + smoothing * chance[-1]) / (before + smoothing))
            failures.append(np.log10(smoothing / (before + smoothing)))
            seen.append(counts[k] > 0)
        arcs = [np.log10(x) for x in chance]
        sums = np.concatenate([[0], np.cumsum(np.where(tokens == _START, 0, arcs[0]))])
        known = np.concatenate([[0], np.cumsum(counts[0] > 0)])
        a, b = starts[:-1] + 1, starts[1:]
        return pa.table(
            {
                "id": table["id"],
                "in_training": table["in_training"],
                "n_tokens": pa.array(b - a),
                "n_known": pa.array(known[b] - known[a]),
                "train_tokens": pa.array(np.full(len(a), n_train)),
                "base_score": pa.array(sums[b] - sums[a]),
                "score": pa.array(
                    [
                        _traverse(order, *([x[i:j].tolist() for x in own] for own in (seen, arcs, failures)))
                        for i, j in zip(a.tolist(), b.tolist())
                    ],
                    pa.float64(),
                ),
            }
        )

    by_block = rows.groupBy("block")
    counts = by_block.applyInArrow(count, "block int, length int, range int, phrases array<long>, counts array<long>")
    totals = counts.groupBy("length", "range").applyInArrow(
        _add_up, "block int, length int, range int, totals array<long>, occurrences long, kinds long"
    )
    vocabulary = totals.where("length = 1").agg(F.sum("occurrences").alias("n_train"), F.sum("kinds").alias("n_kinds"))
    answers = totals.drop("occurrences", "kinds").crossJoin(vocabulary)
    id_type = documents.schema[id_column].dataType.simpleString()
    return (
        by_block.cogroup(answers.groupBy("block"))
        .applyInArrow(
            score,
            f"id {id_type}, in_training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
        .withColumnRenamed("id", id_column)
    )


def held_out_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents from a model that leaves out every seventh, by checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out).select(
        "doc_id",
        (~F.col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
