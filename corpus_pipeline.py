"""Prepare a text corpus for training, stage by stage.

Documents of no known language go first, then all but one of each group of near
duplicates, then those that repeat benchmark passages.  What is left is mixed
to the sources' target weights and dealt into shards of equal size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstat.llm import decontamination, language, mixing, near_duplicates, sharding
from reelstat.session import materialize, recording, remove_made
from reelstat.sources.tables import read_table

#: Intermediate tables of the latest stage.  Its result still reads them until it is written, so the next stage removes them.
_made: list[str] = []


def _stage(operator: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    remove_made(docs.sparkSession, _made)
    with recording(_made):
        return operator(docs)


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text belongs to a language that the corpus labels."""
    return _stage(lambda rows: language.known_language_rows(rows, language.fit_languages(rows)), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _stage(near_duplicates.one_per_group, docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that benchmark passages do not contaminate."""
    return _stage(lambda rows: decontamination.clean_documents(rows, read_table(spark, root, "benchmark")), docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks."""
    return _stage(mixing.repeat_to_mix, docs)


def in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix with the shard of each row."""
    return _stage(sharding.add_shard, docs)


STAGES = [
    ("known_languages", known_languages),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark_passages", without_benchmark_passages),
    ("mixed_to_weights", mixed_to_weights),
    ("in_shards", in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each one's rows are written before the next begins.

    A stage must be written before the next one is called, as its intermediate
    tables go then.
    """
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
