"""From raw documents to token ids: each stage takes the documents its predecessor kept.

Stages read the tables ``labels`` and ``benchmark`` of the data folder.  Every
stage's result is written as Parquet in the cluster's shared folder and read
again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import bpe, decontaminate, near_duplicates, quality, toxicity
from ledgerline.session import run_dir
from ledgerline.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def toxicity_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 percent or more."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def token_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each remaining document, and the text they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality classifier", quality_stage),
    ("toxicity", toxicity_stage),
    ("near-duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("token ids", token_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of the data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
