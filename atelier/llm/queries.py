"""The operators applied to the tables of one folder: ``documents``, ``labels``, ``embeddings`` and ``pages``.

Each function takes the session and the folder and works on whole tables. Public
vocabularies are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import centroids, exact_duplicates, language_id, near_duplicates, packing, quality_rules, repeated_passages, sequence_files
from atelier.llm import source_mix, toxicity, vector_codes, vector_search, web_archives
from atelier.llm.whole_vectors import quantised


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a batch for every token of every document, with the least padding."""
    tokens = packing.count_tokens(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return packing.pack_sequences(tokens)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding"), 64).alias("vector"))
    return vector_search.search(vectors, F.col("vec_id") % 20 == 0, k=20)


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token-id records and described as read back."""
    return sequence_files.sequence_digests(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document."""
    return toxicity.judge_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    judged = quality_rules.judge_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "quality")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = source_mix.mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages archived, normalised to one gzip member per record, and read back."""
    return web_archives.archive_pages(read(spark, folder, "pages"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates of every document."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses with the passages that stand elsewhere too."""
    return repeated_passages.describe_repeated_passages(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.predict_languages(read(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector and what the coding loses."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "label", quantised(F.col("embedding"), 1024).alias("vector"))
    return vector_codes.encode_vectors(vectors)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components and its distance to the centroid."""
    vectors = read(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding"), 1024).alias("vector"))
    return centroids.cluster_vectors(vectors, width=64)


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return exact_duplicates.exact_duplicates(read(spark, folder, "documents"))
