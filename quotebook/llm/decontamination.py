"""Benchmark decontamination: find benchmark passages inside documents.

A prefix-filtered set join with containment 1. Every benchmark item is cut into
windows of ten consecutive words. A window's shingles are ordered by how rare they
are in the documents; as all of them must occur, joining on the rarest one finds
every candidate. The shingle's place in the window gives the only possible start in
the document, the window has to fit between there and the document's end, and the
words themselves are compared last.

The benchmark is read in slices of a bounded size and each slice is broadcast; the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.blocks import block_words
from quotebook.llm.words import ALPHANUMERIC, find_words, phrase_hashes, slices

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
SLICE_BYTES = 8 << 20
_FILTER_BITS = 20


class Windows(NamedTuple):
    """Distinct benchmark windows and the items that hold each of them."""

    words: np.ndarray  # the word hashes of all items, one after the other
    start: np.ndarray  # where each window stands in them
    length: np.ndarray
    item_from: np.ndarray  # the items of window i: items[item_from[i]:item_from[i + 1]]
    items: np.ndarray
    names: np.ndarray  # the items' ids


class Shingles(NamedTuple):
    """Shingle hashes in order, by the number of words in them, with a filter table."""

    keys: dict[int, np.ndarray]
    filters: dict[int, np.ndarray]


def _ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of these sizes, one after the other: each element's range and place in it."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _windows(items: pa.Table, size: int) -> Windows:
    """The items' windows; equal ones are found by a 64-bit hash of their words."""
    words, first = block_words(items, "item_text", ALPHANUMERIC, lower=True)
    held = np.diff(first)
    owner, start = _ranges(np.where(held > 0, np.maximum(held - size, 0) + 1, 0))
    start += first[owner]
    length = np.minimum(held, size)[owner]
    hashes = np.empty(len(start), np.uint64)
    for n in np.unique(length).tolist():
        own = length == n
        hashes[own] = phrase_hashes(words, n)[start[own]]
    _, one, window = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.lexsort((owner, window))
    owner, window = owner[order], window[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (window[1:] != window[:-1])
    names = np.array(items["item"].to_pylist(), dtype=object)
    item_from = np.searchsorted(window[fresh], np.arange(len(one) + 1))
    return Windows(words, start[one], length[one], item_from, owner[fresh], names)


def _table(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _FILTER_BITS, bool)
    table[(keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return table


def _shingles(hashes: dict[int, np.ndarray]) -> Shingles:
    keys = {n: np.unique(h) for n, h in hashes.items()}
    return Shingles(keys, {n: _table(k) for n, k in keys.items()})


def _look_up(shingles: Shingles, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that are keys, and their places among the keys."""
    at = np.flatnonzero(shingles.filters[n][(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
    place = np.minimum(np.searchsorted(shingles.keys[n], hashes[at]), len(shingles.keys[n]) - 1)
    same = shingles.keys[n][place] == hashes[at]
    return at[same], place[same]


def _count_in(documents: DataFrame, text: str, shingles: Shingles) -> dict[int, np.ndarray]:
    """How often each shingle occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {n: np.zeros(len(k), np.int64) for n, k in shared.value.keys.items()}
        for batch in batches:
            for part in slices(batch, text):
                words = find_words(part.column(text), ALPHANUMERIC, lower=True)
                for n, sums in total.items():
                    _, place = _look_up(shared.value, n, phrase_hashes(words.hash, n))
                    sums += np.bincount(place, minlength=len(sums))
        for n, sums in total.items():
            seen = np.flatnonzero(sums)
            yield pa.record_batch({"n": pa.array(np.full(len(seen), n)), "place": pa.array(seen), "times": pa.array(sums[seen])})

    counts = documents.select(text).mapInArrow(count, "n long, place long, times long")
    out = {n: np.zeros(len(k), np.int64) for n, k in shingles.keys.items()}
    found = counts.groupBy("n", "place").agg(F.sum("times").alias("times")).toArrow()
    size, place, times = (found[x].to_numpy() for x in ("n", "place", "times"))
    for n, sums in out.items():
        sums[place[size == n]] = times[size == n]
    return out


class _Index(NamedTuple):
    windows: Windows
    prefixes: Shingles
    #: By shingle length: the candidates of key i are rows first[i] to first[i + 1] of (window, place of the shingle in it).
    first: dict[int, np.ndarray]
    candidates: dict[int, np.ndarray]


def _index(documents: DataFrame, text: str, windows: Windows, shingle_words: int) -> _Index:
    sizes = np.minimum(windows.length, shingle_words)
    hashes, used = {}, {}
    for n in np.unique(sizes).tolist():
        own = sizes == n
        hashes[n] = phrase_hashes(windows.words, n)
        begins, ends = windows.start[own], (windows.start + windows.length)[own] - n + 1
        change = np.bincount(begins, minlength=len(windows.words) + 1) - np.bincount(ends, minlength=len(windows.words) + 1)
        used[n] = hashes[n][np.cumsum(change)[: len(hashes[n])] > 0]
    every = _shingles(used)
    times = _count_in(documents, text, every)
    first, candidates, prefixes = {}, {}, {}
    for n, h in hashes.items():
        own = np.flatnonzero(sizes == n)
        # places outside all windows of this kind get some count, which is never read
        often = times[n][np.minimum(np.searchsorted(every.keys[n], h), len(every.keys[n]) - 1)]
        start, last = windows.start[own], windows.start[own] + windows.length[own] - n
        rarest = start
        for k in range(1, int((last - start).max()) + 1):
            at = np.minimum(start + k, last)
            rarest = np.where(often[at] < often[rarest], at, rarest)
        key = h[rarest]
        order = np.argsort(key, kind="stable")
        prefixes[n] = key
        first[n] = np.append(np.searchsorted(key[order], np.unique(key)), len(key))
        candidates[n] = np.stack([own, rarest - start], axis=1)[order]
    return _Index(windows, _shingles(prefixes), first, candidates)


def _spread(first: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the rows first[place] to first[place + 1]: which place, which row."""
    which, row = _ranges(first[place + 1] - first[place])
    return which, row + first[place][which]


def _occurrences(index: _Index, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of every window that occurs; first has each document's first word."""
    starts, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for n in index.prefixes.keys:
        at, place = _look_up(index.prefixes, n, phrase_hashes(words, n))
        which, row = _spread(index.first[n], place)
        window, offset = index.candidates[n][row].T
        start, length = at[which] - offset, index.windows.length[window]
        document = np.searchsorted(first, at[which], side="right") - 1
        fits = (start >= first[document]) & (start + length <= first[document + 1])
        start, window, length = start[fits], window[fits], length[fits]
        same = np.ones(len(start), bool)
        for k in range(int(length.max()) if len(length) else 0):
            inside = k < length
            same[inside] &= words[start[inside] + k] == index.windows.words[index.windows.start[window[inside]] + k]
        starts.append(start[same])
        numbers.append(window[same])
    return np.concatenate(starts), np.concatenate(numbers)


def _search(shared, text: str, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: _Index = shared.value
        for batch in batches:
            for part in slices(batch, text):
                found = find_words(part.column(text), ALPHANUMERIC, lower=True)
                start, window = _occurrences(index, found.hash, found.first)
                change = np.zeros(len(found.hash) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + index.windows.length[window], -1)
                hit = np.cumsum(change[:-1]) > 0
                document = np.searchsorted(found.first, start, side="right") - 1
                pairs = np.unique(np.stack([document, window], axis=1), axis=0)
                which, row = _spread(index.windows.item_from, pairs[:, 1])
                items = [set(x or ()) for x in part.column("items").to_pylist()]
                for d, item in zip(pairs[which, 0].tolist(), index.windows.names[index.windows.items[row]].tolist()):
                    if item is not None:
                        items[d].add(item)
                masks, counts = [], []
                for i, before in enumerate(part.column("hits").to_pylist()):
                    own = hit[found.first[i] : found.first[i + 1]]
                    if before:
                        own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
                    counts.append(int(own.sum()))
                    masks.append(np.packbits(own).tobytes() if counts[-1] else b"")
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        text: pa.nulls(len(masks), pa.string()) if last else part.column(text),
                        "hits": pa.array(masks, pa.binary()),
                        "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                        "n_words": pa.array(np.diff(found.first)),
                        "n_hit": pa.array(counts, pa.int64()),
                    }
                )

    return search


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Per document the benchmark items it holds passages of.

    Returns one row for each input row: the id, n_words, n_hit (words inside any
    occurrence of a window) and items (their ids as strings, distinct and sorted).
    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case.
    An item with fewer words than a window is one window; one without words matches
    nothing. NULL texts have no words, an item without an id marks words but isn't
    listed, repeated rows are judged alike, and an empty benchmark hits nothing.
    slice_bytes bounds how much benchmark text is broadcast at a time: each slice
    adds one pass over the documents.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("item_text"))
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    n_slices = -(-size // slice_bytes) or 1
    out = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.lit(None).cast("binary").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = f"id {documents.schema[id_column].dataType.simpleString()}, text string, hits binary, items array<string>, n_words long, n_hit long"
    for k in range(n_slices):
        own = items.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(n_slices)) == k).toArrow()
        index = _index(documents, text_column, _windows(own, window_words), shingle_words)
        out = out.select("id", "text", "hits", "items").mapInArrow(
            _search(spark.sparkContext.broadcast(index), "text", last=k == n_slices - 1), schema
        )
    return out.select(F.col("id").alias(id_column), "n_words", "n_hit", "items")


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold benchmark passages, how many words of them, and whose.

    items_sha256 is the digest of the items' ids, sorted and joined with commas.
    """
    found = find_benchmark_passages(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
