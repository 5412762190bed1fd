"""License scans: find license notices in documents by exact set-similarity join.

Fixed phrases name some licenses outright. Beyond them, every passage that holds most
of the words of a notice is found, however it is worded or broken into lines. The words
of the notices are ordered by how many documents have them. A passage that holds the
needed share of a notice must hold one of its few rarest words, so only those are
joined; the passage's length and the word's place in the order rule out more, and the
rest is compared in full.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotebook.llm.columns import bind

#: Phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Characteristic sentences of license notices, with the license's label.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that",
    "gpl-any": "this work is licensed under the gnu general public license",
    "lgpl-any": "this work is licensed under the gnu lesser general public license",
    "agpl-any": "this work is licensed under the gnu affero general public license",
    "gpl-2": "this work is licensed under the gnu general public license version 2",
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "gpl": "you can redistribute it and or modify it under the terms of the gnu general public license",
    "lgpl": "you can redistribute it and or modify it under the terms of the gnu lesser general public license",
    "agpl": "you can redistribute it and or modify it under the terms of the gnu affero general public license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nd": "this work is licensed under a creative commons attribution noderivatives 4 0 international license",
    "cc-by-nc-sa": "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license",
    "cc-by-nc-nd": "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license",
}

#: Licenses that differ in few words, with the phrase that a passage must have to name each.
FAMILIES = {
    "gpl versions": {
        "gpl-any": "gnu general public license",
        "gpl-2": "general public license version 2",
        "gpl-3": "general public license version 3",
        "lgpl-any": "lesser general public license",
        "agpl-any": "affero general public license",
    },
    "gpl terms": {
        "gpl": "gnu general public license",
        "lgpl": "lesser general public license",
        "agpl": "affero general public license",
    },
    "creative commons": {
        "cc-by": "",
        "cc-by-nc": "attribution noncommercial",
        "cc-by-sa": "attribution sharealike",
        "cc-by-nd": "attribution noderivatives",
        "cc-by-nc-sa": "attribution noncommercial sharealike",
        "cc-by-nc-nd": "attribution noncommercial noderivatives",
    },
}

MIN_PERCENT = 80
#: A notice may be spread over at most so many times its words.
MAX_SPREAD = 2
_GAPS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _spaced(text: Column) -> Column:
    """The text's words in lower case, each after one space, and one more space at the end."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), _GAPS, " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _notice_words(notices: dict[str, str]) -> list[str]:
    return sorted({w for text in notices.values() for w in text.split()})


def _rare_words(words: DataFrame, notices: dict[str, str], min_percent: int) -> list[tuple[str, str, int]]:
    """For each notice the rarest words of which a passage needs one: (label, word, place in the order)."""
    asked = F.array(*map(F.lit, _notice_words(notices)))
    counted = words.select(F.explode(F.array_intersect("words", asked)).alias("word")).groupBy("word").count()
    found = {word: n for word, n in counted.collect()}  # one row for each notice word at most
    out = []
    for label, text in notices.items():
        ordered = sorted(set(text.split()), key=lambda w: (found.get(w, 0), w))
        needed = ceil(len(ordered) * min_percent / 100)
        out += [(label, w, i) for i, w in enumerate(ordered[: len(ordered) - needed + 1])]
    return out


def find_notices(
    documents: DataFrame, notices: dict[str, str] = NOTICES, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Per id the labels of the notices it holds, and the largest share of one's words (0 to 1).

    documents has the columns id and words. A notice of n words stands where a block of
    MAX_SPREAD * n words has min_percent of its distinct words and, if it is one of a
    family, its telling phrase. Where notices of one family overlap, those that share the
    most words with the text count.
    """
    spark = documents.sparkSession
    rare = _rare_words(documents, notices, min_percent)
    prefixes = spark.createDataFrame(rare, "label string, word string, place int")
    family = {label: (name, telling) for name, members in FAMILIES.items() for label, telling in members.items()}
    full = spark.createDataFrame(
        [(k, sorted(set(v.split())), MAX_SPREAD * len(v.split()), *family.get(k, (k, ""))) for k, v in notices.items()],
        "label string, notice array<string>, spread int, family string, telling string",
    )
    keys = F.array(*(F.lit(w) for w in sorted({w for _, w, _ in rare})))
    # Passages are twice as long as their step, so every block of step words lies whole in one.
    longest = max(len(text.split()) for text in notices.values())
    step = MAX_SPREAD * longest
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - step, F.lit(0)), F.lit(step))
    passages = (
        documents.where(F.arrays_overlap("words", keys))
        .select("id", F.explode(F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, 2 * step).alias("words")))).alias("p"))
        .select("id", "p.start", "p.words", F.array_distinct("p.words").alias("passage"))
    )
    needed = F.ceil(F.size("notice") * min_percent / 100)
    candidates = (
        passages.select("id", "start", "words", "passage", F.explode(F.array_intersect("passage", keys)).alias("word"))
        .join(F.broadcast(prefixes.join(full, "label")), "word")
        .where((F.size("passage") >= needed) & (F.size("notice") - F.col("place") >= needed))
        .where(F.size(F.array_intersect("passage", "notice")) >= needed)
    )

    def block(i: Column) -> Column:
        words = F.slice("words", i, F.col("spread"))
        spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        told = (F.col("telling") == "") | F.contains(spaced, F.concat(F.lit(" "), "telling", F.lit(" ")))
        shared = F.size(F.array_intersect(words, "notice"))
        return F.struct(F.when(told, shared).otherwise(0).alias("shared"), i.alias("at"))

    # of equally good blocks the last one starts with the notice's own first word
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("words")), block))
    near = Window.partitionBy("id", "family").orderBy("at").rangeBetween(-longest, longest)
    return (
        candidates.withColumn("best", best)
        .where(F.col("best.shared") >= needed)
        .select("id", "family", "label", "best.shared", (F.col("start") + F.col("best.at")).alias("at"), F.size("notice").alias("size"))
        .withColumn("most", F.max("shared").over(near))
        .where("shared = most")
        .groupBy("id")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("shared") / F.col("size")).alias("share"))
    )


def scan_licenses(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: dict[str, str] = NOTICES,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """The licenses that each document names or quotes, one row for each input row.

    Returns the id, n_words, n_base (places of the fixed phrases), first_word and
    last_word (the first and last place's word number from 0, or NULL), base_labels (of
    the phrases), labels (of phrases and notices) and score: 1 for a phrase, else the
    largest share of a notice's words in one passage, 0 for none. Words are runs of
    ASCII letters, digits and non-ASCII characters, in lower case. NULL texts have no
    words. Rows that share an id share their notices, and rows without one have none.
    """
    every = "|".join(PHRASES)
    rows = documents.select(F.col(id_column).alias("id"), _spaced(F.col(text_column)).alias("spaced"))
    labels = F.array(*(F.when(F.contains("spaced", F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()))
    base = rows.select(
        "id",
        (_spaces(F.col("spaced")) - 1).cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.array_compact(labels))).alias("base"),
        F.when(F.col("spaced").rlike(f" (?:{every}) "), F.split("spaced", f" (?=(?:{every}) )")).alias("around"),
    ).select(
        "id",
        "n_words",
        "base",
        F.coalesce(F.size("around") - 1, F.lit(0)).cast("long").alias("n_base"),
        _spaces(F.get("around", F.lit(0))).cast("long").alias("first_word"),
        (F.col("n_words") - _spaces(F.element_at("around", -1))).cast("long").alias("last_word"),
    )
    words = rows.where("id is not null").select("id", F.split(F.trim("spaced"), " ").alias("words"))
    found = find_notices(words, notices, min_percent)
    none = F.array().cast("array<string>")
    return base.join(found, "id", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        bind(F.array_union("base", F.coalesce("found", none)), lambda x: F.array_join(F.array_sort(x), ",")).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
