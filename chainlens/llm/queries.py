"""The corpus operators applied to the tables of a data folder, with their production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (
    exact_dedup, language_id, language_model, line_dedup, mixing, near_dedup, packing, sharding, token_counts,
    vector_codes, vector_search, web_archive,
)
from chainlens.llm.common import read_table
from chainlens.session import scratch_path


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of one another, white space aside, and which copy stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of near-equal bytes for parallel readers, copies kept together."""
    return sharding.shard_by_bytes(read_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The reading order that mixes all sources by their tempered sizes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, and whether it was held out from learning."""
    return language_id.identify_languages(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document costs under the byte-level vocabulary."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_along_curve(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), words=3, threshold=0.85)


def _finite_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, components rounded down to 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return vector_search.top_neighbours(_finite_vectors(spark, root).select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0, 20)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(read_table(spark, root, "documents"), held_out)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lines repeat an earlier one but for small changes."""
    return line_dedup.fuzzy_lines(read_table(spark, root, "documents"))


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in four bytes, with the error that this costs, also summed over its label."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    found = vector_codes.compress_vectors(_finite_vectors(spark, root).select("vec_id", "label", whole.alias("vector")))
    books = ",".join(str(x) for book in found.codebooks for x in book.ravel())
    codes = found.codes.select(
        "vec_id", "label", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return codes.join(labels, codes["label"].eqNullSafe(labels["label"]), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(books.encode()).hexdigest()).alias("codebooks_sha256"))


def web_captures(spark: SparkSession, root: str) -> DataFrame:
    """The crawled pages written as a web archive and read back: what each capture holds or repeats."""
    folder = scratch_path(spark, "web-archive")
    web_archive.write_archive(read_table(spark, root, "pages"), folder)
    captures = web_archive.assemble_captures(web_archive.read_records(spark, folder).drop("payload")).select(
        F.get("metadata", 0)["headers"]["page-id"].cast("long").alias("page_id"), "response.*")
    originals = captures.select(F.col("record_id").alias("original_id"), F.col("page_id").alias("original_page"))
    # a response stands for itself here, so that rows without an original don't meet in one task
    return captures.join(originals, F.coalesce("refers_to", "record_id") == F.col("original_id"), "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", F.col("original_page")).alias("refers_to"))
