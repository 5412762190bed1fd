"""Best-fit packing: lay tokenised documents into as few sequences as possible.

Documents are cut into pieces of at most one sequence. How the pieces are combined
depends on their lengths alone, so the driver plans over the histogram of lengths,
which has one entry for each possible length however large the corpus is.

The plan is a configuration linear program: use as few patterns (lists of lengths that
fit a sequence) as cover all pieces. Multiplicative weights solve it: lengths that are
still uncovered grow dearer, and a knapsack dynamic program prices the patterns worth
most. Whole multiples of the solution are kept, and what rounding leaves over goes
best-fit into the gaps and into new sequences. Pieces then take numbered places of
their length, which Spark hands out by counting within small groups.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotebook.llm.words import UNSPACED, find_words, slices

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
ROUNDS = 60
TOLERANCE = 0.02
RATE = 0.3
#: Words whose tokens a Python worker remembers before it starts afresh.
KNOWN_WORDS = 1_000_000
#: Pieces of one length that are numbered in one group, on average.
GROUP_PIECES = 1000
#: A text that shows whether a tokenizer treats every word by itself.
SPACED_TEXT = " The quick\n\nbrown\tfox,  it's 12 345 years old: naïve. "

Pattern = tuple[int, ...]


class _Encoder:
    """Token ids of whole texts. No token spans white space, so known words are looked up."""

    def __init__(self, rules: str):
        self.tokenizer = Tokenizer.from_str(rules)
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str], hashes: list[int]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(hashes))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each row's ids, with the separator at the end."""
        words = find_words(texts, UNSPACED, lower=False)
        distinct, one, place = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        keys = distinct.tolist()
        number = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(number < 0)
        if len(new):
            data, at = words.data.tobytes(), one[new]
            spelled = [data[a:b].decode("utf-8") for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
            number[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn(spelled, distinct[new].tolist())
        word = number[place]
        sizes = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(sizes)
        stream = self.ids[np.arange(sizes.sum()) + np.repeat(self.starts[word] - (ends - sizes), sizes)]
        bounds = np.concatenate([[0], ends])[words.first]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.append(stream[a:b], np.uint32(SEPARATOR))


@lru_cache(maxsize=1)
def _encoder(rules: str) -> _Encoder:
    """One encoder for each Python worker, so that later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Encoder(rules)


def _require_separate_words(rules: str) -> None:
    """Refuse tokenizers that give white space tokens of its own or join words across it."""
    encoder = _Encoder(rules)
    (by_word,) = encoder.encode(pa.array([SPACED_TEXT]))
    if by_word[:-1].tolist() != encoder.tokenizer.encode(SPACED_TEXT, add_special_tokens=False).ids:
        raise ValueError("packing needs a tokenizer whose tokens neither hold nor span white space")


def tokenised_pieces(documents: DataFrame, id_column: str, text_column: str, tokenizer: str, size: int) -> DataFrame:
    """The documents' pieces: id, piece, start, length and ids_crc32, without the tokens."""
    rules = open(tokenizer, encoding="utf-8").read()
    _require_separate_words(rules)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rules)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [
                    (i, k, a, len(ids[a : a + size]), zlib.crc32(ids[a : a + size].astype("<u4").tobytes()))
                    for i, ids in enumerate(encoder.encode(part.column("text")))
                    for k, a in enumerate(range(0, len(ids), size))
                ]
                row, piece, start, length, crc = (pa.array(x, pa.int64()) for x in zip(*rows))
                yield pa.record_batch(
                    {
                        "id": part.column("id").take(row),
                        "piece": piece.cast(pa.int32()),
                        "start": start,
                        "length": length,
                        "ids_crc32": crc,
                    }
                )

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def _knapsack(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most value that fits into each capacity, and the length to take first."""
    best, first = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for c in range(1, size + 1):
        taken = values[1 : c + 1] + best[c - 1 :: -1][:c]
        k = int(np.argmax(taken))
        if taken[k] > best[c - 1]:
            best[c], first[c] = taken[k], k + 1
        else:
            best[c] = best[c - 1]
    return best, first


def _fill(first: np.ndarray, room: int) -> list[int]:
    out = []
    while room > 0:
        if first[room]:
            out.append(int(first[room]))
            room -= out[-1]
        else:
            room -= 1
    return out


def _solve(demand: np.ndarray, rounds: int) -> dict[Pattern, float]:
    """How often to use which pattern, in fractions, from multiplicative weights.

    A length is first worth the share of a sequence that it fills. Each round prices the
    best pattern around every length, uses those worth nearly most, and lowers the
    weights of the lengths they cover. In the end each pattern is scaled down until none
    of its lengths is covered more than once.
    """
    size = len(demand) - 1
    asked = np.flatnonzero(demand)
    weights = np.zeros(size + 1)
    weights[asked] = asked / size
    used: dict[Pattern, float] = defaultdict(float)
    covered = np.zeros(size + 1)
    for _ in range(rounds):
        best, first = _knapsack(weights, size)
        worth = weights[asked] + best[size - asked]
        gain = np.zeros(size + 1)
        for s in asked[worth >= (1 - TOLERANCE) * worth.max()].tolist():
            pattern = tuple(sorted([s, *_fill(first, size - s)], reverse=True))
            lengths = Counter(pattern)
            times = min(demand[k] / m for k, m in lengths.items())
            used[pattern] += times
            for k, m in lengths.items():
                gain[k] += m * times / demand[k]
        covered += gain
        weights *= np.exp(-RATE * gain / gain.max())
    return {p: x / max(covered[k] for k in p) for p, x in used.items()}


def _best_fit(left: np.ndarray, plan: Counter[Pattern], size: int) -> Counter[Pattern]:
    """Put remaining pieces, longest first, where the least room stays; equal sequences move together."""
    rooms: dict[int, Counter[Pattern]] = defaultdict(Counter)
    for pattern, n in plan.items():
        rooms[size - sum(pattern)][pattern] += n
    for s in range(size, 0, -1):
        n = int(left[s])
        room = s
        while n:
            while room < size and not rooms.get(room):
                room += 1
            if room >= size and not rooms.get(size):
                each = size // s
                if n >= each:
                    rooms[size - each * s][(s,) * each] += n // each
                if n % each:
                    rooms[size - n % each * s][(s,) * (n % each)] += 1
                break
            pattern, there = next(iter(rooms[room].items()))
            moved = min(n, there)
            rooms[room][pattern] -= moved
            if not rooms[room][pattern]:
                del rooms[room][pattern]
            rooms[room - s][(*pattern, s)] += moved
            n -= moved
    out: Counter[Pattern] = Counter()
    for patterns in rooms.values():
        out.update(patterns)
    return +out


def plan_patterns(demand: np.ndarray, rounds: int = ROUNDS) -> Counter[Pattern]:
    """How often to use which pattern so that all pieces have a place.

    demand[s] is the number of pieces of length s; the last s is a whole sequence. The
    program is solved again for what rounding down leaves, as long as that places a
    tenth of it.
    """
    size = len(demand) - 1
    left = demand.astype(np.int64)
    plan: Counter[Pattern] = Counter()
    while left.any():
        before = left.sum()
        for pattern, x in sorted(_solve(left, rounds).items(), key=lambda p: (-p[1], p[0])):
            lengths = Counter(pattern)
            times = min(int(x), *(int(left[k]) // m for k, m in lengths.items()))
            if times > 0:
                plan[pattern] += times
                for k, m in lengths.items():
                    left[k] -= m * times
        if left.sum() > 0.9 * before:
            break
    return _best_fit(left, plan, size)


def _places(plan: Counter[Pattern]) -> dict[str, np.ndarray]:
    """Ranges of places: the n pieces of a length from number first on go to n sequences."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, n in plan.items():
        offset = 0
        for s in pattern:
            rows.append((s, taken[s], sequence, offset))
            taken[s] += n
            offset += s
        sequence += n
    rows.sort()
    return dict(zip(("length", "first", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T))


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    rounds: int = ROUNDS,
) -> DataFrame:
    """A place in a sequence for every piece of every document.

    A document's tokens are those of the tokenizer file, which must not join text across
    white space, and one separator (id 0). Only documents longer than a sequence are
    cut. Returns the id, piece, start (tokens of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and offset.
    NULL and empty texts are a separator alone. Repeated rows are packed once each.
    """
    spark = documents.sparkSession
    pieces = tokenised_pieces(documents, id_column, text_column, tokenizer, sequence_tokens).checkpoint()
    demand = np.zeros(sequence_tokens + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row for each length
        demand[length] = n
    places = spark.sparkContext.broadcast(_places(plan_patterns(demand, rounds)))
    n_groups = max(1, int(demand.max()) // GROUP_PIECES)
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(n_groups)))
    before = (
        grouped.groupBy("length", "group")
        .count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count"))
    )
    own = Window.partitionBy("length", "group").orderBy("id", "piece")
    numbered = (
        grouped.withColumn("number", F.row_number().over(own) - 1)
        .join(before, ["length", "group"])
        .select("id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to = places.value
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            lengths, which = np.unique(length, return_inverse=True)
            row = np.empty(len(length), np.int64)
            for k, s in enumerate(lengths):
                a, b = np.searchsorted(to["length"], [s, s + 1])
                own = which == k
                row[own] = a + np.searchsorted(to["first"][a:b], number[own], side="right") - 1
            yield pa.record_batch(
                {x: batch.column(x) for x in ("id", "piece", "start", "length", "ids_crc32")}
                | {
                    "sequence_id": pa.array(to["sequence"][row] + number - to["first"][row]),
                    "offset": pa.array(to["offset"][row]),
                }
            )

    id_type = documents.schema[id_column].dataType.simpleString()
    return numbered.mapInArrow(
        place,
        f"id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_column)


def packed_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
