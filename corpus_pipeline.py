"""From raw documents to a training mixture: five stages, each written as a table that the next one reads.

Every stage takes the session, the documents that the stage before kept, and the folder of the source
tables. All but the last return the columns of ``documents``. Rows without an id can't be told apart, so
the stages that judge by id keep them; rows that repeat an id share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.contamination import benchmark_hits
from cairn.llm.fuzzy_lines import unique_lines
from cairn.llm.near_duplicates import near_duplicates
from cairn.llm.quality import judged
from cairn.llm.source_mix import mixed
from cairn.llm.tables import load, stored


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` except those whose ``doc_id`` is in ``gone``."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judged(docs).where("kept").select(docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere; those left without any text go."""
    left = unique_lines(docs).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where("not kept"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without(docs, benchmark_hits(docs, load(spark, sf_dir, "benchmark")).where("contaminated"))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in the target mixture, with the probability of each document."""
    return mixed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", copies),
    ("benchmark decontamination", benchmark_leaks),
    ("source mixture", source_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mixture of the folder's documents."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
