"""Filtering and packing stages of a corpus pipeline.

A stage takes the documents that the stage before kept.  Filters return the rows that stay, with
all columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.llm.languages import UNKNOWN, learn_profiles, predicted_language
from coverset.llm.near_duplicates import near_duplicates
from coverset.llm.packing import packed
from coverset.llm.quality import passes, quality_figures
from coverset.llm.tokens import tokenizer_file
from coverset.session import materialize, shared_dir

# A text less like the nearest language than this is in none of the known ones.
LEAST_LIKENESS = 0.25


def free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    name = "_made"
    while name in docs.columns:
        name += "_"
    return name


def rows_where(docs: DataFrame, made, keep) -> DataFrame:
    """The rows for which ``keep`` of the value ``made`` holds; the value is computed once a row."""
    name = free_name(docs)
    return docs.withColumn(name, made).where(keep(F.col(name))).drop(name)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts go."""
    return rows_where(docs, quality_figures(docs["text"]), passes)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones.  Texts without letters go; without any
    labelled document all others stay."""
    profiles = learn_profiles(docs, "text", "lang")
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return rows_where(docs, predicted_language(docs["text"], profiles),
                      lambda found: (found["language"] != UNKNOWN) & (found["score"] >= LEAST_LIKENESS))


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number of its own for each row, in the order of ``doc_id``, rows without one last.

    Unique ids serve as they are.  Otherwise the rows are numbered and written once, so that every
    later read finds the same numbers.
    """
    if docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("doc_id is null or n > 1").isEmpty():
        return docs.withColumn(name, F.col("doc_id"))
    folder = shared_dir(docs.sparkSession, "numbered-documents")
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    ordered.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``.

    Every row is a document of its own, also where rows share a ``doc_id`` or have none.  Texts
    without words are in no group and stay.
    """
    key = free_name(docs)
    keyed = with_row_keys(docs, key)
    copies = materialize(near_duplicates(keyed, key, "text").where("not kept").select(key))
    return keyed.join(copies.hint("merge"), key, "left_anti").select(*docs.columns)


def pack_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, similar documents next to each other."""
    return packed(docs, "doc_id", "text", tokenizer_file())
