"""Chat formatting: repair the order of roles at the least cost and render the turns.

A legal conversation may open with a system turn, then user and assistant alternate,
and the assistant speaks last. A dynamic program over this automaton decides for every
message whether it opens a turn in its own role, is relabelled, joins the turn before
it, or needs an empty turn put before it.

Long conversations are cut into segments of a bounded number of messages. Each segment
first yields its cost from every state to every other, a small matrix. Combining these
fixes the states between segments, and then each segment is decoded by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotebook.plans.workspace import run_folder

ROLES = ("system", "user", "assistant")
START = 3
#: The roles that may follow each role, and the start.
NEXT = {0: (1,), 1: (2,), 2: (1,), START: (0, 1)}
STATES = range(4)
LAST = 2

RELABEL, RELABEL_UNKNOWN, MERGE, INSERT = 4, 1, 1, 3
SEGMENT_TURNS = 1000
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

Step = tuple[int, int, str, tuple[int, ...]]  # cost, next state, action, empty turns before


def _gap(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest turns that make role legal after state; None if nothing does."""
    if role in NEXT[state]:
        return ()
    return next(((x,) for x in NEXT[state] if role in NEXT[x]), None)


def _steps(role: str | None) -> list[list[Step]]:
    """By state, what can be done with a message of a role."""
    own = ROLES.index(role) if role in ROLES else None
    out = []
    for state in STATES:
        steps: list[Step] = []
        for new in range(len(ROLES)):
            change = 0 if new == own else RELABEL_UNKNOWN if own is None else RELABEL
            gap = _gap(state, new)
            if gap is not None:
                steps.append((change + INSERT * len(gap), new, "keep" if new == own else "relabel", gap))
            if state == new:
                steps.append((change + MERGE, new, "merge", ()))
        out.append(steps)
    return out


_STEPS = {role: _steps(role) for role in (*ROLES, None)}


def _closing(state: int) -> tuple[int, ...]:
    """The empty turns that end a conversation legally."""
    return () if state == LAST else (LAST,) if state == 1 else (1, LAST)


def _forward(roles: list[str | None], costs: list[float]) -> tuple[list[float], list[list[tuple[int, Step] | None]]]:
    """The least cost of every state after the messages, and how each state was reached."""
    back = []
    for role in roles:
        best, came = [float("inf")] * len(STATES), [None] * len(STATES)
        for state, steps in enumerate(_STEPS.get(role, _STEPS[None])):
            for step in steps:
                if costs[state] + step[0] < best[step[1]]:
                    best[step[1]], came[step[1]] = costs[state] + step[0], (state, step)
        costs = best
        back.append(came)
    return costs, back


def _from(state: int) -> list[float]:
    return [0 if s == state else float("inf") for s in STATES]


def _segments(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[tuple, list[dict]]]:
    """Consecutive rows that agree in the columns."""
    key = itemgetter(*columns)
    for k, rows in groupby((row for batch in batches for row in batch.to_pylist()), key):
        yield k, list(rows)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*some), schema)], schema=schema)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each segment's least cost from every state to every state."""
    for key, rows in _segments(batches, "id", "segment"):
        roles = [row["role"] for row in rows]
        yield *key, [float(c) for s in STATES for c in _forward(roles, _from(s))[0]]


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The state before and after each segment on the cheapest way through the conversation."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        costs, back = _from(START), []
        for part in row["parts"]:
            ways = [min((costs[a] + part["costs"][4 * a + b], a) for a in STATES) for b in STATES]
            costs = [c for c, _ in ways]
            back.append([a for _, a in ways])
        state, last = min(STATES[:3], key=lambda s: costs[s] + INSERT * len(_closing(s))), True
        for part, came in zip(reversed(row["parts"]), reversed(back)):
            yield row["id"], part["segment"], came[state], state, last
            state, last = came[state], False


def _decode(rows: list[dict]) -> Iterator[tuple]:
    """The repaired messages of a segment: place, turn, role, action, text and rendered."""
    _, back = _forward([row["role"] for row in rows], _from(rows[0]["enter"]))
    steps, state = [], rows[0]["leave"]
    for came in reversed(back):
        before, step = came[state]
        steps.append((before, step))
        state = before
    place = 0

    def opened(role: int, text: str, after: int) -> str:
        return ("" if after == START else CLOSE) + f"{OPEN}{ROLES[role]}\n{text}"

    for row, (state, (_, role, action, gap)) in zip(rows, reversed(steps)):
        text = row["text"] or ""
        safe = text.replace("<|", "< |")
        for empty in gap:
            yield place, None, ROLES[empty], "insert", "", opened(empty, "", state)
            place, state = place + 1, empty
        yield place, row["turn"], ROLES[role], action, text, f"\n\n{safe}" if action == "merge" else opened(role, safe, state)
        place, state = place + 1, role
    if rows[0]["last"]:
        for empty in _closing(role):
            yield place, None, ROLES[empty], "insert", "", opened(empty, "", role)
            place, role = place + 1, empty


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for key, rows in _segments(batches, "id", "segment"):
        *others, final = _decode(rows)
        yield from ((*key, *x) for x in others)
        yield *key, *final[:-1], final[-1] + (CLOSE if rows[0]["last"] else "")


def _mapped(rows: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], columns: str) -> DataFrame:
    """Rows made from all of a partition's rows in their order, with the id column and others."""
    schema = StructType([rows.schema["id"], *StructType.fromDDL(columns)])
    fields = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _batches(make(batches), fields), schema)


def format_chats(
    messages: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Legal, rendered conversations, one row for each message and each inserted empty turn.

    Returns the id, segment and place (which order the rows), turn (NULL for inserted
    ones), role, action (keep, relabel, merge or insert), text and rendered; a
    conversation's rendered parts joined in order are its full text. Messages are taken
    by turn, then role and text. Repeated rows count once if they have an id and a turn;
    without these, equal messages may stem from different places, so all stay. Messages
    without a turn come last, unknown and NULL roles are relabelled, NULL texts are empty, and messages
    without an id form one conversation. Marks within texts are broken up.
    """
    placed = F.col("id").isNotNull() & F.col("turn").isNotNull()
    folder = run_folder(messages.sparkSession, "chat-format")
    (
        messages.select(
            F.col(id_column).alias("id"),
            F.col(turn_column).cast("long").alias("turn"),
            F.lower(F.trim(role_column)).alias("role"),
            F.col(text_column).alias("text"),
        )
        .withColumn("copy", F.when(~placed, F.monotonically_increasing_id()))
        .distinct()
        .orderBy("id", F.asc_nulls_last("turn"), F.asc_nulls_last("role"), F.xxhash64("text"), "copy")
        .select("id", "turn", "role", "text", F.monotonically_increasing_id().alias("at"))
        .write.parquet(f"{folder}/messages")
    )
    # Written, as both uses below need the same numbers.
    rows = messages.sparkSession.read.parquet(f"{folder}/messages").withColumn(
        "segment", F.floor(F.col("at") / segment_turns).cast("long")
    )
    ordered = lambda x: x.repartition("id", "segment").sortWithinPartitions("id", "segment", "at")
    costs = _mapped(ordered(rows.select("id", "segment", "at", "role")), _measure, "segment long, costs array<double>")
    parts = costs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("segment", "costs"))).alias("parts"))
    states = _mapped(parts, _join_segments, "segment long, enter int, leave int, last boolean")
    joined = rows.alias("r").join(
        states.alias("s"), F.col("r.id").eqNullSafe(F.col("s.id")) & (F.col("r.segment") == F.col("s.segment"))
    )
    return _mapped(
        ordered(joined.select("r.*", "enter", "leave", "last")),
        _render,
        "segment long, place long, turn long, role string, action string, text string, rendered string",
    ).withColumnRenamed("id", id_column)


def formatted_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """All conversations with legal roles, rendered turn by turn."""
    return format_chats(spark.read.parquet(f"{tables}/conversations.parquet"))
