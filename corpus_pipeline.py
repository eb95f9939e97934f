"""From raw documents to token files for training, in five stages.

Each stage works on all that the one before kept:

1. drop documents that the quality classifier rejects,
2. keep one document of each near-duplicate class,
3. drop documents that hold benchmark passages,
4. repeat and shuffle documents so that sources reach their target weights,
5. write token files and return each document's place in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import decontaminate
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.quality_classifier import quality_score, train_quality_model
from strata.llm.queries import fold, tokenizer_file
from strata.llm.token_files import read_token_files, write_token_files
from strata.session import new_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds more likely good than bad."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_quality_model(docs, labels, fold(F.col("doc_id"), 3) != 1)
    return docs.where(quality_score(spark, F.col("text"), model) >= 0.5)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return drop_near_duplicates(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontaminate(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks, in shuffled order."""
    return mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents in their shuffled order; returns each one's place and checksum."""
    folder = new_work_folder(spark, "token-files")
    write_token_files(spark, docs, tokenizer_file("word_bpe_49k.json").decode(), folder, keep_order=True)
    return read_token_files(spark, folder)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_target_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every result but the last is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            folder = new_work_folder(spark, "stage")
            docs.write.parquet(folder)
            docs = spark.read.parquet(folder)
    return docs
