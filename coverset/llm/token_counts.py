"""Token totals, quantiles and truncated totals of a corpus from one exact length histogram.

Documents are counted by encoded length.  The histogram has one row for each distinct length, so
its size depends on the longest document and not on the number of documents; suffix sums over it
answer questions about any context limit without another look at the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverset.llm.batches import as_text, slices
from coverset.llm.tokens import ENCODED_BYTES, encoder, shared_tokenizer


def token_count(df: DataFrame, text: str, tokenizer: str) -> Column:
    """The number of token ids of each text in column ``text``; 0 for null and empty texts."""
    spec = shared_tokenizer(df.sparkSession, tokenizer)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        texts = as_text(texts)
        encode = encoder(spec.value)
        parts = [encode.lengths(texts[a:b]) for a, b in slices(texts, ENCODED_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())

    return count(F.col(text))


def length_histogram(documents: DataFrame, text: str, tokenizer: str) -> DataFrame:
    """(n_tokens, n_documents): documents of each encoded length.

    Null and empty texts count as length 0, repeated rows count each time, other columns are
    ignored; an empty table gives an empty histogram.
    """
    lengths = documents.select(token_count(documents, text, tokenizer).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """The histogram with, for a context limit of ``n_tokens`` at each row:

    * ``documents_longer``: documents that the limit would cut;
    * ``total_tokens``: tokens of documents that fit whole;
    * ``truncated_tokens``: tokens left when every document is cut to the limit;
    * ``quantile``: share of documents that fit whole.
    """
    longer = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    upto = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.col("n_tokens")
    sums = histogram.select(
        n, "n_documents",
        F.coalesce(F.sum("n_documents").over(longer), F.lit(0)).alias("documents_longer"),
        F.sum(n * F.col("n_documents")).over(upto).alias("total_tokens"),
        F.sum("n_documents").over(upto).alias("_fit"),
    )
    return sums.select(
        n, "n_documents", "documents_longer", "total_tokens",
        (F.col("total_tokens") + n * F.col("documents_longer")).alias("truncated_tokens"),
        (F.col("_fit") / (F.col("_fit") + F.col("documents_longer"))).alias("quantile"),
    )


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(context, truncated_tokens): tokens left for each context limit, also between lengths."""
    cuts = F.array(*[F.lit(x).cast("long") for x in limits])
    return (
        histogram.select("n_tokens", "n_documents", F.explode(cuts).alias("context"))
        .groupBy("context").agg(F.sum(F.least("n_tokens", "context") * F.col("n_documents")).alias("truncated_tokens"))
    )


def length_quantile(suffix_sums: DataFrame, level: float) -> DataFrame:
    """One row: the smallest length at which at least ``level`` of all documents fit whole."""
    return suffix_sums.where(F.col("quantile") >= level).agg(F.min("n_tokens").alias("n_tokens"))
