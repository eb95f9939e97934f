"""Each corpus operator over the tables of one folder.

Functions take the session and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels`` as Parquet.  Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontamination, disclosure, fertility, language_model, mixing, near_duplicates, quality_classifier, ranked_search,
    token_counts, token_files, toxic_passages, url_filter, whitening,
)
from strata.session import new_work_folder


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file, read where the job is planned."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(id_: Column, folds: int) -> Column:
    """The part of ``folds`` equal parts to which a row belongs, by a checksum of its id."""
    return F.crc32(id_.cast("string")) % folds


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return token_counts.token_counts(documents, tokenizer_file("byte_bpe_50k.json").decode())


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(spark, spark.read.parquet(f"{folder}/documents.parquet"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_filter.judge_urls(spark, spark.read.parquet(f"{folder}/pages.parquet"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return the place and checksum of each, read back."""
    target = new_work_folder(spark, "token-files")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    token_files.write_token_files(spark, documents, tokenizer_file("word_bpe_49k.json").decode(), target)
    return token_files.read_token_files(spark, target)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = decontamination.contamination(spark, documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated and shuffled so that small sources weigh more."""
    return mixing.mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))


def document_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data and of the terms that disclose it."""
    found = disclosure.disclosures(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    places = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    terms = F.transform("terms", lambda s: F.concat_ws(":", F.lit("term"), s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in disclosure.PATTERNS),
        F.sha2(F.concat_ws(",", places), 256).alias("base_sha256"),
        F.concat_ws(",", F.concat(places, terms)).alias("spans"),
    )


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it; every third label is held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(F.col("doc_id"), 3) != 1)
    return fertility.quality_rules(spark, documents, tokenizer_file("piece_bpe_32k.model"), labels=labels)


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of every document; every seventh is held out of training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return language_model.language_model_scores(spark, documents, fold(F.col("doc_id"), 7) == 2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; every third is held out of training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality_classifier.train_quality_model(documents, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    score = quality_classifier.quality_score(spark, F.col("text"), model)
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document and its number of toxic passages; every third is held out of training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxic_passages.train_toxicity_model(spark, documents, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    found = documents.select("doc_id", held_out.alias("held_out"), toxic_passages.toxicity(spark, F.col("text"), model).alias("found"))
    score = F.col("found.score")
    return found.select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.7).cast("int").alias("predicted"),
        F.size("found.passages").cast("long").alias("n_passages"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened embeddings, a row for each vector and component."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = whitening.fit_whitening(embeddings)
    rows = whitening.whiten(spark, embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(x)) for x in model.explained)) if len(model.explained) else F.array(F.lit(None).cast("double"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def benchmark_results(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return ranked_search.ranked_documents(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
