"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one starts, so a failure costs one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from barflow.llm import language, lines, mixing, packing, simhash
from barflow.llm.words import read_documents
from barflow.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.keep_identified(docs, language.learn_dictionaries(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that occurred before, but for a few edits."""
    return lines.drop_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first_of_each(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of languages that fall short of their share of tokens."""
    return mixing.mix(docs, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of equal length."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is one row per packed piece."""
    docs = read_documents(spark, sf_dir)
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
