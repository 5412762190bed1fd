"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last one returns the places of their tokens in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebook.llm.decontamination import find_benchmark_passages
from quotebook.llm.near_duplicates import group_near_duplicates
from quotebook.llm.packing import pack_documents
from quotebook.llm.quality_rules import keep_good_documents
from quotebook.llm.secret_scans import mask_secrets
from quotebook.plans.workspace import run_folder

#: Stands for a row where ids are missing or repeated: rows agree in it if id and text do.
ROW_KEY = "pipeline_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep what passes the quality rules, without boilerplate lines."""
    return keep_good_documents(_keyed(docs), id_column=ROW_KEY).drop(ROW_KEY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    keyed = _keyed(docs)
    kept = group_near_duplicates(keyed, id_column=ROW_KEY).where("kept").select(ROW_KEY)
    return keyed.join(kept, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents without passages of the benchmark."""
    keyed = _keyed(docs)
    found = find_benchmark_passages(keyed, spark.read.parquet(f"{tables}/benchmark.parquet"), id_column=ROW_KEY)
    return keyed.join(found.where("n_hit > 0").select(ROW_KEY), ROW_KEY, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask secrets in the texts and keep all documents."""
    keyed = _keyed(docs)
    return mask_secrets(keyed, id_column=ROW_KEY, repository_column=ROW_KEY).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
