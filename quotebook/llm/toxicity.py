"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's embedding adds up hashed rows for the word itself and for its first letters,
so that inflected forms of a stem share what was learnt. Filters of several widths
slide over the text, each keeps its highest response, and a logistic layer weighs them.
The threshold is calibrated for each language, which is told from the text's own
function words.

The model is fitted on a bounded sample of labelled documents. Their word hashes, not
their texts, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.words import ALPHANUMERIC, Words, find_words, mix, slices

TRAINING_ROWS = 8000
#: Bytes of text that the training documents may have together; the driver holds about four times as much.
TRAINING_BYTES = 48 << 20
#: No training document may take up more than this part of them.
LONGEST_SHARE = 1 / 16
#: A word or stem needs this many training documents to have an embedding.
MIN_DOCUMENTS = 5
BUCKET_BITS = 18
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIX_BYTES = (4, 6, 8)
STEPS = 60
BATCH = 200
RATE = 0.01

#: Common function words by language; a text's language is the one it holds most of.
FUNCTION_WORDS = {
    "en": "the of and to is that it with for was on are this as by",
    "de": "der die das und ist nicht mit von zu den ein eine auf sich im",
    "fr": "le la les et des du que qui dans pour par est sur une pas",
    "es": "el los las y que del se por con una para al es en su",
}


class Model(NamedTuple):
    embeddings: np.ndarray  # bucket, dimension
    filters: np.ndarray  # dimension, place within the filter (all widths in turn), filter
    bias: np.ndarray  # width and filter
    weights: np.ndarray  # width and filter
    offset: float
    thresholds: np.ndarray  # log-odds by language, as in FUNCTION_WORDS; the last for none


def _buckets(words: Words) -> np.ndarray:
    """A row for each word: the bucket of itself and of each of its beginnings."""
    sums = words.byte_sums()
    hashes = [words.hash, *(mix(words.prefixes(n, sums) + np.uint64(n)) for n in PREFIX_BYTES)]
    return np.stack([(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for h in hashes], axis=1)


def _languages(words: Words) -> np.ndarray:
    """Each row's language by its function words; the number of languages if it has none."""
    known = find_words(pa.array(list(FUNCTION_WORDS.values())), ALPHANUMERIC, lower=True)
    order = np.argsort(known.hash)
    keys, language = known.hash[order], known.row()[order]
    at = np.minimum(np.searchsorted(keys, words.hash), len(keys) - 1)
    same = keys[at] == words.hash
    counts = np.zeros((len(words.first) - 1, len(FUNCTION_WORDS)), np.int64)
    np.add.at(counts, (words.row()[same], language[at[same]]), 1)
    return np.where(counts.any(axis=1), counts.argmax(axis=1), len(FUNCTION_WORDS))


def _responses(model: Model, buckets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every filter's response at every word, the padded embeddings, and where rows begin in them.

    Rows are followed by blank words, so that no filter reaches into the next row and
    an empty row has a response as well.
    """
    gap = max(WIDTHS)
    starts = first + gap * np.arange(len(first))
    words = np.zeros((starts[-1] + gap, model.embeddings.shape[1]), np.float32)
    words[np.arange(len(buckets)) + gap * np.repeat(np.arange(len(first) - 1), np.diff(first))] = model.embeddings[
        buckets
    ].sum(axis=1)
    n = starts[-1]
    single = words @ model.filters.reshape(model.filters.shape[0], -1)
    single = single.reshape(len(words), -1, FILTERS)
    out, place = [], 0
    for width in WIDTHS:
        out.append(sum(single[k : k + n, place + k] for k in range(width)))
        place += width
    return np.concatenate(out, axis=1) + model.bias, words, starts


def _log_odds(model: Model, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    responses, _, starts = _responses(model, buckets, first)
    pooled = np.maximum(np.maximum.reduceat(responses, starts[:-1]), 0)
    return pooled @ model.weights + model.offset


def _fit(buckets: list[np.ndarray], toxic: np.ndarray, steps: int) -> Model:
    """Train on whole texts, given as the buckets of their words, with the Adam rule.

    One filter starts from how much more often toxic texts hold each word, so that a few
    hundred texts are enough to learn from.
    """
    random = np.random.default_rng(7)
    size, places = len(WIDTHS) * FILTERS, sum(WIDTHS)
    documents = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for own, label in zip(buckets, toxic.astype(int)):
        documents[label, np.unique(own)] += 1
    common = (documents.sum(axis=0) >= MIN_DOCUMENTS)[:, None]
    model = Model(
        (random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)) * common).astype(np.float32),
        random.normal(0, 0.3, (DIMENSIONS, places, FILTERS)).astype(np.float32),
        np.zeros(size, np.float32),
        random.normal(0, 0.3, size).astype(np.float32),
        0.0,
        np.zeros(len(FUNCTION_WORDS) + 1),
    )
    # the first filter starts out as the mean log-ratio of a word's buckets between the classes
    shares = (documents + 1) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 2)
    model.embeddings[:, :1] = np.log(shares[1] / shares[0])[:, None] / buckets[0].shape[1] * common
    model.filters[:, 0, 0] = np.arange(DIMENSIONS) == 0
    model.weights[0] = 1
    trained = [model.embeddings, model.filters, model.bias, model.weights, np.full(1, np.log(toxic.mean() / (1 - toxic.mean())))]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in trained]
    order = np.concatenate([random.permutation(len(buckets)) for _ in range(-(-steps * BATCH // len(buckets)))])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * BATCH : step * BATCH]
        first = np.cumsum([0, *(len(buckets[i]) for i in rows)])
        own = np.concatenate([buckets[i] for i in rows])
        responses, words, starts = _responses(model, own, first)
        best = np.stack([responses[a:b].argmax(axis=0) + a for a, b in zip(starts, starts[1:])])
        highest = responses[best, np.arange(size)]
        pooled = np.maximum(highest, 0)
        error = (1 / (1 + np.exp(-(pooled @ trained[3] + trained[4]))) - toxic[rows]) / len(rows)
        back = error[:, None] * trained[3] * (highest > 0)
        slopes = [np.zeros_like(x) for x in trained]
        slopes[2][:], slopes[3][:], slopes[4][:] = back.sum(axis=0), error @ pooled, error.sum()
        by_word = np.zeros_like(words)
        place = 0
        for w, width in enumerate(WIDTHS):
            for k in range(width):
                for f in range(FILTERS):
                    g, where = back[:, w * FILTERS + f], best[:, w * FILTERS + f] + k
                    slopes[1][:, place + k, f] = g @ words[where]
                    np.add.at(by_word, where, g[:, None] * trained[1][:, place + k, f])
            place += width
        padded = np.arange(len(own)) + max(WIDTHS) * np.repeat(np.arange(len(rows)), np.diff(first))
        used = np.flatnonzero(by_word[padded].any(axis=1))
        for column in own[used].T:
            np.add.at(slopes[0], column, by_word[padded[used]])
        slopes[0] *= common
        for x, slope, (mean, square) in zip(trained, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            x -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        model = model._replace(offset=float(trained[4][0]))
    return model


def _threshold(odds: np.ndarray, toxic: np.ndarray) -> float:
    """The log-odds between the two documents where splitting gives the best F1 score."""
    order = np.argsort(-odds, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(odds) + 1) + toxic.sum())
    k = int(np.argmax(f1))
    after = odds[order[k + 1]] if k + 1 < len(odds) else odds[order[k]] - 1
    return float(odds[order[k]] + after) / 2


def _calibrated(model: Model, buckets: list[np.ndarray], language: np.ndarray, toxic: np.ndarray) -> Model:
    parts = [buckets[i : i + BATCH] for i in range(0, len(buckets), BATCH)]
    odds = np.concatenate([_log_odds(model, np.concatenate(own), np.cumsum([0, *map(len, own)])) for own in parts])
    overall = _threshold(odds, toxic)
    thresholds = np.full(len(FUNCTION_WORDS) + 1, overall)
    for k in range(len(thresholds)):
        own = language == k
        if toxic[own].sum() >= 10:
            thresholds[k] = _threshold(odds[own], toxic[own])
    return model._replace(thresholds=thresholds)


def train(documents: DataFrame, text_column: str, label_column: str, steps: int = STEPS) -> Model | None:
    """A model from labelled documents; None if one of the classes is missing.

    A quarter of them only calibrates the thresholds.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), ALPHANUMERIC, lower=True)
                buckets = _buckets(words)
                yield pa.record_batch(
                    {
                        "toxic": part.column("toxic"),
                        "language": pa.array(_languages(words), pa.int32()),
                        "buckets": pa.array([buckets[a:b].tobytes() for a, b in zip(words.first, words.first[1:])], pa.binary()),
                    }
                )

    rows = (
        documents.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic"))
        .mapInArrow(hashed, "toxic int, language int, buckets binary")
        .toArrow()
    )
    buckets = [np.frombuffer(x, np.int32).reshape(-1, 1 + len(PREFIX_BYTES)) for x in rows["buckets"].to_pylist()]
    toxic, language = rows["toxic"].to_numpy().astype(np.float64), rows["language"].to_numpy()
    order = np.random.default_rng(11).permutation(len(toxic))
    fit, rest = order[len(order) // 4 :], order[: len(order) // 4]
    if not 0 < toxic[fit].sum() < len(fit):
        return None
    model = _fit([buckets[i] for i in fit], toxic[fit], steps)
    rest = rest if toxic[rest].any() else order
    return _calibrated(model, [buckets[i] for i in rest], language[rest], toxic[rest])


def _within_bytes(known: DataFrame, most: int) -> DataFrame:
    """The first texts, by the hash of their id, that have at most so many bytes together."""
    known = known.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0))).where(F.col("size") <= most * LONGEST_SHARE)
    known = known.checkpoint()
    total, last = 0, None
    for place, size in sorted(known.select("place", "size").collect()):  # as many rows as texts to learn from
        total += size
        if total > most:
            break
        last = place
    return known.where(F.col("place") <= F.lit(last).cast("long"))


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    in_training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_rows: int = TRAINING_ROWS,
    training_bytes: int = TRAINING_BYTES,
    steps: int = STEPS,
) -> DataFrame:
    """A toxicity score from 0 to 1 for every document, and predicted, 1 from 0.5 on.

    Returns one row for each input row. The model sees the texts of at most
    training_rows labelled documents with training_bytes of text together, chosen by a hash
    of the id among those in training, and one text where an id is repeated. Texts are never
    cut: those above a sixteenth of training_bytes are not learnt from. Labels outside 0 and 1
    are left out. Without documents of both classes every score is 0. NULL texts are scored
    as empty ones.
    """
    chosen = (
        labels.select(id_column, label_column)
        .where(F.col(label_column).isin(0, 1) & in_training)
        .dropDuplicates([id_column])
        .orderBy(F.xxhash64(id_column), id_column)
        .limit(training_rows)
    )
    known = (
        documents.select(id_column, text_column)
        .join(F.broadcast(chosen), id_column)
        .groupBy(id_column)
        .agg(F.max(F.struct(F.col(text_column).alias("text"), F.col(label_column).alias("label"))).alias("row"))
        .select("row.*", F.xxhash64(id_column).alias("place"))
    )
    shared = documents.sparkSession.sparkContext.broadcast(train(_within_bytes(known, training_bytes), "text", "label", steps))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                scores = np.zeros(part.num_rows)
                if model is not None:
                    words = find_words(part.column("text"), ALPHANUMERIC, lower=True)
                    odds = _log_odds(model, _buckets(words), words.first) - model.thresholds[_languages(words)]
                    scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                yield pa.record_batch(
                    {"id": part.column("id"), "score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32))}
                )

    id_type = documents.schema[id_column].dataType.simpleString()
    return (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(score, f"id {id_type}, score double, predicted int")
        .withColumnRenamed("id", id_column)
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents from a model that learns from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents, labels = (spark.read.parquet(f"{tables}/{x}.parquet") for x in ("documents", "labels"))
    return score_toxicity(documents, labels, ~held_out).select("doc_id", held_out.alias("held_out"), "score", "predicted")
