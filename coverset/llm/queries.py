"""The operators applied to the tables of a data folder, whole, with their usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.llm.fingerprints import edit_fingerprints
from coverset.llm.languages import learn_profiles, predicted_language
from coverset.llm.near_duplicates import near_duplicates
from coverset.llm.neural_lm import scored, train
from coverset.llm.packing import packed
from coverset.llm.pieces import encoded, shared_model
from coverset.llm.quality import base_failed, passes, quality_figures
from coverset.llm.sharding import rendezvous_shard, sharded
from coverset.llm.token_counts import length_histogram, with_suffix_sums
from coverset.llm.tokens import tokenizer_file
from coverset.llm.url_filters import Rule, filter_cascade, host_of, judged, path_of
from coverset.sources.tables import read_table

SHARDS = 8
URL_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]
# A page with a larger share of these characters counts as junk.
JUNK_SYMBOLS, JUNK_SHARE = "#*$%", 0.05


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packed(read_table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharded(documents, "doc_id", [1.0] * SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by encoded length, with totals for a context limit of every such length."""
    documents = read_table(spark, data_dir, "documents")
    return with_suffix_sums(length_histogram(documents, "text", tokenizer_file()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it passes the rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", quality_figures(F.col("text")).alias("f"))
    f = F.col("f")
    return documents.select("doc_id", "f.*", base_failed(f).alias("base_failed"), passes(f).alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by profiles of the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = learn_profiles(documents.where(~held_out), "text", "lang")
    found = documents.select(
        "doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), profiles).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text", size=4)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with their likeness."""
    return edit_fingerprints(read_table(spark, data_dir, "documents"), "doc_id", "text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by rule, else by the list of URLs that gave junk pages."""
    pages = read_table(spark, data_dir, "pages")
    html = F.coalesce("html", F.lit(""))
    symbols = F.length(html) - F.length(F.translate(html, JUNK_SYMBOLS, ""))
    keys = pages.select(
        F.concat(host_of(F.col("url")), path_of(F.col("url"))).alias("key"),
        (symbols > JUNK_SHARE * F.length(html)).alias("junk"))
    return judged(pages.select("page_id", "url"), "url", URL_RULES, filter_cascade(keys, "key", "junk")).drop("url")


def piece_segmentations(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The ``n`` best segmentations of every document, and whether the best ids give its text back."""
    documents = read_table(spark, data_dir, "documents")
    model = shared_model(documents, tokenizer_file("piece_bpe_32k.model"))
    return documents.select("doc_id", encoded(F.col("text"), model, n).alias("found")).select("doc_id", "found.*")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability by a model of the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    model = train(documents.where(~held_out), "text")
    found = scored(documents, F.struct("doc_id", held_out.alias("held_out")), F.col("text"), model)
    return found.select(
        "key.*", "n_tokens", "n_known", F.lit(model.vocabulary.total).alias("train_tokens"), "base_score", "score")
