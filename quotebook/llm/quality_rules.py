"""Quality rules: reject short, repetitive and boilerplate documents.

Two rules look at a document alone: it needs some words, and few of them may stand in
phrases that the document repeats. The third looks across documents: lines that recur
on many documents of a host are boilerplate, and a document that consists of little
else is rejected.

Copies of one page share all their lines, which doesn't make these boilerplate. So copies
and near copies count as one document. Equal texts are merged first. Among the texts with
lines that still recur, near copies are found by sketches: the smallest hashes of their
phrases. The smallest of all are a text's keys; it is compared with the first text of those
keys that it shares several of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.columns import BLANK_RUN, BLANKS, bind, total, words_of

MIN_WORDS = 20
PHRASE_WORDS = 8
MAX_REPEAT_PERCENT = 30
LINE_DOCUMENTS = 50
MAX_BOILERPLATE_PERCENT = 70
#: Sketches hold so many hashes of phrases of so many words; the smallest ones find similar texts.
SKETCH_HASHES = 128
SKETCH_WORDS = 5
SKETCH_KEYS = 8
#: Texts that share fewer of their keys are taken for different.
SHARED_KEYS = 2
#: Texts that share this part of their phrases are near copies.
COPY_PERCENT = 75


def _repeated_words(words: Column, n: int) -> Column:
    """How many words stand in runs of n words that the array holds twice or more."""

    def covered(phrases: Column) -> Column:
        placed = F.sort_array(F.transform(phrases, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda e, k: F.coalesce(F.get(s, k)["x"] == e["x"], F.lit(False))
            return F.transform(F.filter(s, lambda e, k: same(e, k - 1) | same(e, k + 1)), lambda e: e["i"])

        reach = lambda starts: total(
            F.transform(starts, lambda a, k: F.least(F.lit(n), F.coalesce(F.get(starts, k + 1) - a, F.lit(n))).cast("long"))
        )
        return bind(F.sort_array(bind(placed, repeated)), reach)

    def of_hashes(h: Column) -> Column:
        phrases = F.transform(F.sequence(F.lit(0), F.size(h) - n), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(n))))
        none = F.lit(0).cast("long")
        return F.when(F.size(h) <= n, none).otherwise(
            bind(phrases, lambda p: F.when(F.size(p) == F.size(F.array_distinct(p)), none).otherwise(covered(p)))
        )

    return bind(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def measure(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return (
        documents.withColumn("_words", words_of(text))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.regexp_replace(text, BLANK_RUN, "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_words"), PHRASE_WORDS),
            }
        )
        .drop("_words")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
    )


def _plain(text: Column) -> Column:
    """The text in lower case and with every number as 0."""
    return F.regexp_replace(F.lower(text), "[0-9]+", "0")


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def _sketch(text: Column) -> Column:
    """The smallest hashes of the text's phrases; a shorter text is one phrase."""

    def phrases(h: Column) -> Column:
        last = F.greatest(F.size(h) - SKETCH_WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.hash(*(F.get(h, i + k) for k in range(SKETCH_WORDS))))

    hashes = bind(F.transform(words_of(text), lambda w: F.xxhash64(w)), phrases)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_HASHES)


def _are_near_copies(a: Column, b: Column) -> Column:
    """Whether two sketches share enough of the smallest hashes of both."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_HASHES)
    shared = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return 100 * shared >= COPY_PERCENT * F.size(smallest)


def _recurring_lines(hashed: DataFrame, line_documents: int) -> DataFrame:
    """The lines that line_documents documents hold, where near copies count as one."""
    seen = hashed.select(F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"), "copy").distinct()
    enough = lambda rows: rows.groupBy("line").count().where(F.col("count") >= line_documents).select("line")
    held = seen.join(enough(seen), "line")
    sketches = hashed.groupBy("copy").agg(F.min("sketch").alias("sketch"))
    keys = F.slice("sketch", 1, SKETCH_KEYS)
    texts = sketches.join(held.select("copy").distinct(), "copy").select("copy", F.size(keys).alias("n"), F.explode(keys).alias("key"))
    first = texts.groupBy("key").agg(F.min("copy").alias("first"))
    # only texts that agree in several keys are worth moving their sketches
    pairs = (
        texts.join(first, "key")
        .where("first < copy")
        .groupBy("copy", "first", "n")
        .count()
        .where(F.col("count") >= F.least("n", F.lit(SHARED_KEYS)))
    )
    other = sketches.select(F.col("copy").alias("first"), F.col("sketch").alias("first_sketch"))
    near = (
        pairs.select("copy", "first")
        .join(sketches, "copy")
        .join(other, "first")
        .where(_are_near_copies(F.col("sketch"), F.col("first_sketch")))
        .groupBy("copy")
        .agg(F.min("first").alias("first"))
    )
    return enough(held.join(near, "copy", "left").select("line", F.coalesce("first", "copy").alias("copy")).distinct())


def find_boilerplate(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    line_documents: int = LINE_DOCUMENTS,
) -> DataFrame:
    """Per document the lines it holds that recur across its host, if any.

    Returns the id, boilerplate (the lines' hashes) and depleted (whether little else is
    left of the document). A line recurs if line_documents documents of the host hold it;
    copies and near copies count as one. NULL hosts count as one host; rows without an id
    are never listed.
    """
    lines = F.filter(F.transform(F.split(_plain(F.col(text_column)), "\n"), _trimmed), lambda x: x != "")
    hashed = documents.select(
        F.col(id_column).alias("id"),
        F.transform(
            lines,
            lambda x: F.struct(F.xxhash64(F.col(host_column), x).alias("line"), F.length(x).alias("length")),
        ).alias("lines"),
        F.xxhash64(lines).alias("copy"),
        _sketch(_plain(F.col(text_column))).alias("sketch"),
    )
    return (
        hashed.where("id is not null")
        .select("id", total(F.transform("lines", lambda x: x["length"].cast("long"))).alias("all"), F.posexplode("lines").alias("at", "x"))
        .select("id", "all", "at", "x.line", "x.length")
        .join(_recurring_lines(hashed, line_documents), "line", "left_semi")
        .groupBy("id", "at")
        .agg(F.max("length").alias("length"), F.max("all").alias("all"), F.max("line").alias("line"))
        .groupBy(F.col("id").alias(id_column))
        .agg(
            F.collect_set("line").alias("boilerplate"),
            (100 * F.sum("length") > MAX_BOILERPLATE_PERCENT * F.max("all")).alias("depleted"),
        )
    )


def _without_lines(rows: DataFrame, found: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """The documents in _row without the lines found in them; depleted documents go."""
    text = F.col(f"_row.{text_column}")
    hashed = lambda x: F.xxhash64(F.col(f"_row.{host_column}"), _trimmed(_plain(x)))
    left = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("boilerplate", hashed(x)))
    cleaned = F.when(F.col("boilerplate").isNull(), text).otherwise(F.array_join(left, "\n"))
    return (
        rows.select("_row", F.col(f"_row.{id_column}").alias(id_column))
        .join(found, id_column, "left")
        .where("depleted is null or not depleted")
        .select(*(cleaned.alias(c) if c == text_column else F.col(f"_row.`{c}`") for c in rows.schema["_row"].dataType.names))
    )


def remove_boilerplate_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    line_documents: int = LINE_DOCUMENTS,
) -> DataFrame:
    """The documents without lines that recur across their host; depleted documents go.

    Rows without an id and NULL texts stay as they are, and so do all other columns.
    """
    found = find_boilerplate(documents, id_column, text_column, host_column, line_documents)
    return _without_lines(documents.select(F.struct("*").alias("_row")), found, id_column, text_column, host_column)


def judge_quality(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """The documents' measures and the verdict kept, one row for each input row.

    NULL and empty texts have no words and so aren't kept. Repeated rows are judged
    alike. Rows without an id are judged by the rules for single documents alone.
    """
    found = find_boilerplate(documents, id_column, text_column, host_column).select(id_column, "depleted")
    return (
        measure(documents.select(id_column, F.col(text_column).alias("text")))
        .drop("text")
        .join(found.where("depleted"), id_column, "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull())
        .drop("depleted")
    )


def keep_good_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """The documents that pass all rules, with their own columns and without boilerplate lines."""
    judged = measure(documents.select(F.struct("*").alias("_row"), F.col(text_column).alias("text")))
    found = find_boilerplate(documents, id_column, text_column, host_column)
    return _without_lines(judged.where("not base_failed").select("_row"), found, id_column, text_column, host_column)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as the host."""
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))
