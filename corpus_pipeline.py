"""From raw documents to training tokens, in stages that each work on all the one before has kept.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Every stage is a function of ``(spark, docs, base_dir)``.  All but the last return the columns of
``documents``; each result is written to the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.languages import UNKNOWN, fit_languages, with_languages
from coursemill.llm.mixture import mixture_plan, repeated_rows, sized_documents
from coursemill.llm.near_duplicates import near_duplicate_groups
from coursemill.llm.queries import cycled_weights, table, tokenizer_model
from coursemill.llm.repeated_spans import without_repeated_passages
from coursemill.llm.segmentation import with_tokens
from coursemill.llm.staging import staged


def packed(docs: DataFrame) -> DataFrame:
    """The id and text, and all columns but the text in one, so that a stage can add columns of any name."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "doc_id", "text")


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*["text" if c == "text" else f"row.`{c}`" for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null texts and texts without a letter."""
    model = fit_languages(docs)
    if not model.languages:  # no document has a label to learn from
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return unpacked(with_languages(packed(docs), model).filter(F.col("lang_pred") != UNKNOWN), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near-duplicates."""
    copies = near_duplicate_groups(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; a document keeps the rest of its text."""
    return unpacked(without_repeated_passages(packed(docs)), docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of sources with larger weights; every document stays at least once."""
    plan = mixture_plan(sized_documents(docs), cycled_weights, portion=1.5, least=1.0)
    return repeated_rows(docs, plan, least=1)


def training_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document under merge-dropout."""
    return with_tokens(docs.select("doc_id", "lang", "source", "text"), tokenizer_model()).drop("text")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", first_passages),
    ("mixture", weighted_sources),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").config("spark.ui.enabled", "false").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
