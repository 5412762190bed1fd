"""Near-duplicate detection with circulant MinHash.

Two permutations give all signature coordinates: the first scatters the shingles, the
second is shifted by one place for each further coordinate. Bands of coordinates put
similar documents into common buckets, and links are confirmed on the full sets.

Documents with equal sets are merged beforehand. Within a bucket, documents that are
connected already need no check. So each bucket's members are first checked against its
most central one, which joins most large groups. Where a bucket still falls apart, small
ones are paired in full. Large ones are cut into parts of a bounded number and length of
texts, each two parts meet in a task, and only links that connect something leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.components import connect
from quotebook.llm.words import UNSPACED, Words, find_words, mix, phrase_hashes, slices
from quotebook.plans.workspace import run_folder

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS = 24
BAND_ROWS = 4
#: Buckets of more members are compared part by part.
PAIRED_MEMBERS = 32
PART_MEMBERS = 1000
PART_SHINGLES = 1 << 20


def _shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles; a shorter text is one shingle, one without words has none."""
    hashes = phrase_hashes(words.hash, n)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= n:
            yield np.unique(hashes[a : b - n + 1])
        else:
            yield phrase_hashes(words.hash[a:b], b - a) if b > a else np.empty(0, np.uint64)


def _signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A key for each band of each set, none of which may be empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    scattered = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), bands), np.uint64)
    x, y = np.empty_like(scattered), np.empty_like(scattered)
    for band in range(bands):
        key = np.full(len(sets), band, np.uint64)
        for row in range(rows):
            np.add(scattered, np.uint32(band * rows + row), out=x)
            for factor, shift in ((0x7FEB352D, 16), (0x846CA68B, 15)):
                np.right_shift(x, np.uint32(shift), out=y)
                np.bitwise_xor(x, y, out=x)
                np.multiply(x, np.uint32(factor), out=x)
            np.right_shift(x, np.uint32(16), out=y)
            np.bitwise_xor(x, y, out=x)
            key = mix(key + np.minimum.reduceat(x, starts))
        keys[:, band] = key
    return keys


def _sign(documents: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """Per document its set's size, digest and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(_shingle_sets(find_words(part.column("text"), UNSPACED, lower=True), shingle_words))
                full = [s for s in sets if len(s)]
                keys = iter(_signatures(full, bands, rows).astype(np.int64).tolist() if full else ())
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "size": pa.array([len(s) for s in sets], pa.int64()),
                        "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                        "bands": pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    }
                )

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(sign, f"id {id_type}, size long, digest binary, bands array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                sides = (
                    _shingle_sets(find_words(part.column(x), UNSPACED, lower=True), shingle_words)
                    for x in ("text_a", "text_b")
                )
                similar = []
                for a, b in zip(*sides):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    similar.append(100 * common >= min_percent * (len(a) + len(b) - common))
                yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, f"a {id_type}, b {id_type}")


def _near_in_size(min_percent: int) -> Column:
    return F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * min_percent


def _with_centre(buckets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of every member of a bucket and the one that shares most buckets with others."""
    central = buckets.groupBy("id").agg(F.sum("members").alias("met"))
    ranked = buckets.join(central, "id")
    best = ranked.groupBy("key").agg(F.max(F.struct("met", "id", "size")).alias("best"))
    pairs = ranked.join(best, "key").select(
        F.col("id").alias("id_a"), F.col("size").alias("size_a"), F.col("best.id").alias("id_b"), F.col("best.size").alias("size_b")
    )
    return _ordered(pairs.where("id_a <> id_b").where(_near_in_size(min_percent)))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def _still_apart(buckets: DataFrame) -> DataFrame:
    """The buckets with several components, and the largest component of each."""
    return (
        buckets.groupBy("key", "root")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
        .select("key", "largest")
    )


def _in_full(apart: DataFrame, min_percent: int) -> DataFrame:
    """All pairs of different components in small buckets."""
    small = apart.where(F.col("members") <= PAIRED_MEMBERS)
    left = small.where("root <> largest").select("key", *(F.col(x).alias(f"{x}_a") for x in ("id", "size", "root")))
    right = small.select("key", "largest", *(F.col(x).alias(f"{x}_b") for x in ("id", "size", "root")))
    pairs = left.join(right, "key").where("root_a <> root_b and (root_b = largest or id_a < id_b)")
    return _ordered(pairs.where(_near_in_size(min_percent)))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two sets share."""
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times[shingle] > 1
    row, shingle = row[shared], (np.cumsum(times > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle)
    row, shingle = row[order], shingle[order]
    out, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, width):
        a, b = np.searchsorted(shingle, [low, low + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[a:b], shingle[a:b] - low] = 1
        out += holds @ holds.T
    return out


def _part_by_part(apart: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links that join components in large buckets."""

    def link(table: pa.Table) -> pa.Table:
        sets = []
        for batch in table.select(["text"]).to_batches():
            for part in slices(batch, "text"):
                sets += _shingle_sets(find_words(part.column("text"), UNSPACED, lower=True), shingle_words)
        sizes, common = np.array([len(s) for s in sets]), _common(sets)
        similar = 100 * common >= min_percent * (sizes[:, None] + sizes - common)
        _, label = np.unique(table["root"].to_numpy(), return_inverse=True)
        links = []
        for i in range(len(sets)):
            near = np.flatnonzero(similar[i] & (label != label[i]))
            met, one = np.unique(label[near], return_index=True)
            links += [(i, j) for j in near[one].tolist()]
            label[np.isin(label, met)] = label[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": table["id"].take(pa.array(a)), "b": table["id"].take(pa.array(b))})

    parts = F.ceil(F.greatest(F.col("members") / PART_MEMBERS, F.col("shingles") / PART_SHINGLES)).cast("int")
    cells = (
        apart.where(F.col("members") > PAIRED_MEMBERS)
        .select("key", "id", "root", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("key", "id", "root", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return cells.join(texts, "id").groupBy("key", "i", "j").applyInArrow(link, f"a {id_type}, b {id_type}")


def group_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Each document's component of near-duplicates.

    Returns one row for each input row: the id, n_shingles (distinct ones), component_id
    (the least id connected with it) and kept (whether that is its own id). Two
    documents are linked if their sets' intersection holds min_percent of the union.
    Words are runs without white space, with A to Z as a to z. A text shorter than a
    shingle is one shingle. NULL and wordless texts are linked with nothing. Rows
    without an id join their copies' component, or else have none and are kept.
    A pair at the threshold is missed with a probability of
    (1 - similarity ** band_rows) ** bands, 3 in a million by default.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # ids may be repeated with other texts, so texts are compared under a hash of both
    hashed = rows.where("id is not null").select(F.xxhash64("id", "text").alias("id"), "text")
    own_id = F.struct("id", F.xxhash64("id", "text").alias("hash"))
    signed = _sign(rows.select(own_id.alias("id"), "text"), shingle_words, bands, band_rows).checkpoint()
    classes = (
        signed.where("size > 0 and id.id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("own"), F.first("size").alias("size"), F.first("bands").alias("bands"))
        .select("digest", F.col("own.hash").alias("id"), F.col("own.id").alias("least"), "size", "bands")
    )
    buckets = classes.select("id", "size", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("members"), F.sum("size").alias("shingles")).where("members > 1")
    buckets = buckets.join(shared, "key").checkpoint()
    roots = None
    if not buckets.isEmpty():
        folder = run_folder(spark, "near-duplicates")
        hashed.join(buckets.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).write.parquet(folder)
        texts = spark.read.parquet(folder)
        links = _confirm(_with_centre(buckets, min_percent), texts, shingle_words, min_percent).checkpoint()
        labelled = buckets.join(connect(links), "id", "left").withColumn("root", F.coalesce("root", "id"))
        apart = labelled.join(_still_apart(labelled), "key").checkpoint()
        more = _confirm(_in_full(apart, min_percent), texts, shingle_words, min_percent).union(
            _part_by_part(apart, texts, shingle_words, min_percent)
        )
        roots = connect(links.union(more))
    groups = classes.select("digest", F.col("least").alias("component"))
    if roots is not None:
        linked = classes.select("digest", "id", "least").join(roots, "id")
        least = linked.groupBy("root").agg(F.min("least").alias("joint"))
        joint = linked.join(least, "root").select("digest", "joint")
        groups = groups.join(joint, "digest", "left").select("digest", F.coalesce("joint", "component").alias("component"))
    component = F.coalesce("component", "id.id")
    return signed.join(groups, "digest", "left").select(
        F.col("id.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id.id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return group_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=4)
