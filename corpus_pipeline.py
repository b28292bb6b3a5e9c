"""Turn a raw document table into token sequences for training, stage by stage.

Every stage reads what the one before it kept, as Parquet, and passes on whole documents
with all their columns; the last one returns token ids.  Rows that share a ``doc_id`` are
treated as one document: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import decontamination, language_id, piece_encoding, secret_scan, shingle_join
from stratum.operators.joins import small_side
from stratum.session import fresh_dir


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    return language_id.keep_recognised(docs, language_id.fit(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    found = shingle_join.similar_documents(docs)
    copies = found.where("doc_id <> component_id").select("doc_id").checkpoint()
    # Sent to every task as long as they are few enough, the ids spare the texts a shuffle.
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder and bring the length column up to date."""
    masked = secret_scan.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte span of each token."""
    return piece_encoding.encode(docs, piece_encoding.default_model())


STAGES = [
    ("language_id", recognised_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secret_scan", masked_secrets),
    ("piece_encoding", token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table; what each keeps is written to the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
