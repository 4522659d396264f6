"""Corpus queries over the tables of a folder, each a thin call of its operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (
    byte_pairs, decontamination, hard_negatives, language, mixing, near_duplicates, phrases, quality, sharding,
    token_files, toxicity, vector_search, web_archives,
)
from reelstat.sources.tables import read_table


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document when sources weigh 1, 2, 3 in turn."""
    mixed = mixing.source_mix(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, with nearly equal bytes in all 40 shards."""
    placed = sharding.place_rows(read_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat 13 or more consecutive words of a benchmark item."""
    hits = decontamination.benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are at least 85% the same."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def _fold(folds: int) -> Column:
    """A stable fold of each document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    return language.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted", "evidence")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit_quality(docs.where(_fold(5) != 0), labels.where(_fold(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "content_score", "metadata_score",
        "score", "kept")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vector_search.nearest_vectors(read_table(spark, root, "embeddings"), every=20)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files with the tokenizer in ``TOKENIZER_DIR`` and describe what is read back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.tokens_on_disk(read_table(spark, root, "documents"), vocabulary, end_id=2)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and describe the records read back from them."""
    return web_archives.archived_pages(read_table(spark, root, "pages"))


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, root, "documents"))


def hard_negative_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding and its nearest of the same label, near ones of other labels.

    Every seventh label is moved to the next one, as wrong labels would be.
    """
    rows = read_table(spark, root, "embeddings").where("vec_id is not null")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", label), every=100)


def byte_pair_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents with the ranks in ``TOKENIZER_DIR``, decode them, and give digests of both."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        vocabulary = file.read()
    decoded = byte_pairs.decode_texts(byte_pairs.encode_texts(read_table(spark, root, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
