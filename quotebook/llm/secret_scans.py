"""Secret scans: find credentials and tell live ones from widely copied examples.

Patterns give candidates with their places in the text. How many owners and
repositories hold the same candidate is counted across the corpus: a value in the hands
of many owners, or of a few in many repositories, comes from documentation or a template.
One that stays with a single owner looks live, in however many repositories it is used. Loose patterns, which match much that is harmless, only count where
the ownership makes them look live.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.columns import bind


class Kind(NamedTuple):
    """A kind of secret: its pattern, which group is the value, and the lengths needed."""

    name: str
    pattern: str
    group: int
    min_value: int
    strict: bool = True


KINDS = (
    Kind("assign", "(?i)(?:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
    Kind("access", "AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", "[0-9a-f]{32,}", 0, 32),
    Kind("prefixed", "\\b(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_)[A-Za-z0-9_-]{16,}", 0, 16, False),
    Kind("jwt", "\\beyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]+", 0, 20, False),
)
#: A value that this many owners hold is an example.
EXAMPLE_OWNERS = 5
#: So is one that several owners hold in this many repositories together.
EXAMPLE_REPOSITORIES = 20
MASK, EXAMPLE_MASK = "[secret]", "[example]"


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """Array of (start, order, end, kind, value) of a kind's leftmost, non-overlapping matches."""

    def placed(whole: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            step = lambda done, i: F.struct(
                (done["at"] + F.length(F.get(gaps, i)) + F.length(F.get(whole, i))).alias("at"),
                F.concat(done["ends"], F.array(done["at"] + F.length(F.get(gaps, i)) + F.length(F.get(whole, i)))).alias("ends"),
            )
            first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends"))
            ends = F.aggregate(F.sequence(F.lit(0), F.size(whole) - 1), first, step, lambda x: x["ends"])
            value = lambda m: F.regexp_extract(m, kind.pattern, kind.group) if kind.group else m
            return bind(
                ends,
                lambda e: F.transform(
                    whole,
                    lambda m, i: F.struct(
                        (F.get(e, i) - F.length(m)).alias("start"),
                        F.lit(order).alias("order"),
                        F.get(e, i).alias("end"),
                        F.lit(kind.name).alias("kind"),
                        value(m).alias("value"),
                    ),
                ),
            )

        return bind(F.split(text, kind.pattern, -1), with_gaps)

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    found = F.when(text.rlike(kind.pattern), bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), placed))
    return F.filter(F.coalesce(found, none), lambda x: F.length(x["value"]) >= kind.min_value)


def find_candidates(text: Column) -> Column:
    """All candidates of all kinds in a text, by start and then by kind; places count code points."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_matches(text, kind, k) for k, kind in enumerate(KINDS))))


def common_values(
    candidates: DataFrame, example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES
) -> DataFrame:
    """Hashes of the values that are widely copied, with their numbers of owners and repositories.

    These are held by example_owners owners, or by several in example_repositories
    repositories. candidates has the columns owner, repository and found. Rows whose
    owner is NULL count for neither.
    """
    return (
        candidates.where("owner is not null")
        .select("owner", "repository", F.explode("found.value").alias("value"))
        .select(F.xxhash64("value").alias("value"), "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .count()
        .groupBy("value")
        .agg(F.count("owner").alias("owners"), F.sum("count").alias("repositories"))
        .where((F.col("owners") >= example_owners) | ((F.col("owners") > 1) & (F.col("repositories") >= example_repositories)))
    )


def _examples(rows: DataFrame, example_owners: int) -> DataFrame:
    """Per id the hashes of its values that are examples."""
    return (
        rows.where("id is not null")
        .select("id", F.explode("found.value").alias("value"))
        .select("id", F.xxhash64("value").alias("value"))
        .join(common_values(rows, example_owners).select("value"), "value", "left_semi")
        .groupBy("id")
        .agg(F.collect_set("value").alias("examples"))
    )


def _is_live(candidate: Column) -> Column:
    return ~F.coalesce(F.array_contains("examples", F.xxhash64(candidate["value"])), F.lit(False))


def scan_secrets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """The secrets of each document, one row for each input row.

    Returns the id, secrets (structs of kind, start, end, value and live, by start) and
    base (those of the strict kinds). Strict kinds always count, the others only where
    they look live. Places count code points, ends are exclusive. NULL texts hold no
    secrets. Rows without an id are never taken for examples.
    """
    strict = [k.name for k in KINDS if k.strict]
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.col(owner_column).alias("owner"),
        F.col(repository_column).alias("repository"),
        find_candidates(F.col(text_column)).alias("found"),
    ).checkpoint()
    judged = rows.join(_examples(rows, example_owners), "id", "left")
    judged = judged.select("id", F.transform("found", lambda x: x.withField("live", _is_live(x))).alias("found"))
    return judged.select(
        F.col("id").alias(id_column),
        F.filter("found", lambda x: x["kind"].isin(strict) | x["live"]).alias("secrets"),
        F.filter("found", lambda x: x["kind"].isin(strict)).alias("base"),
    )


def mask_secrets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """The documents with every secret masked: live ones as [secret], copied examples as [example].

    All rows stay, with their other columns as they are. Overlapping secrets get one mask.
    """
    found = find_candidates(F.col(text_column))
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.col(owner_column).alias("owner"),
        F.col(repository_column).alias("repository"),
        found.alias("found"),
    ).where(F.size("found") > 0)
    text = F.col(f"row.{text_column}")

    def step(done: Column, x: Column) -> Column:
        mask = F.when(_is_live(x), MASK).otherwise(EXAMPLE_MASK)
        before = F.substring(text, done["end"] + 1, x["start"] - done["end"])
        parts = F.when(x["start"] >= done["end"], F.concat(done["parts"], F.array(before, mask))).otherwise(done["parts"])
        return F.struct(F.greatest(done["end"], x["end"]).alias("end"), parts.alias("parts"))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["end"] + 1, F.length(text)))

    first = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    masked = F.when(F.size("found") > 0, F.aggregate("found", first, step, rest)).otherwise(text)
    return (
        documents.select(F.struct("*").alias("row"), found.alias("found"), F.col(id_column).alias("id"))
        .join(_examples(rows, example_owners), "id", "left")
        .select(*(masked.alias(c) if c == text_column else F.col(f"row.`{c}`") for c in documents.columns))
    )


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document; a document's source is the owner, the document the repository."""
    found = scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    spell = lambda xs: F.array_join(F.transform(xs, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spell("base").cast("binary"), 256).alias("base_sha256"),
        spell("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda x: x["live"])).cast("long").alias("n_live"),
    )
