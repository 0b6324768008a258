"""Propose spending codes for expenditure rows that lack one.

A multinomial naive Bayes model learns the three-letter codes from the words
of coded rows' descriptions and payee names.  Training is one distributed
aggregation (word counts per code) and scoring is a map over the uncoded
rows, both inside Spark ML.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as tb

FEATURES = 1 << 18
SMOOTHING = 0.5


def with_code_text(expn: DataFrame) -> DataFrame:
    """Add ``code`` (upper-cased, trimmed spending code, NULL if blank) and ``text`` (words to learn from)."""
    code = F.upper(F.trim(F.col("expn_code")))
    text = F.lower(F.concat_ws(" ", F.col("expn_dscr"), F.col("payee_naml"), F.col("payee_namf")))
    return expn.withColumn("code", F.when(code != "", code)).withColumn("text", text)


def train(coded: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit naive Bayes on coded rows; return the scoring pipeline and the code of each label index."""
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^a-z0-9]+", minTokenLength=2)
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES)
    featured = counts.transform(words.transform(coded))
    index = StringIndexer(inputCol="code", outputCol="label", handleInvalid="skip").fit(featured)
    bayes = NaiveBayes(smoothing=SMOOTHING, modelType="multinomial").fit(index.transform(featured))
    return PipelineModel(stages=[words, counts, bayes]), list(index.labels)


def propose(model: tuple[PipelineModel, list[str]], rows: DataFrame) -> DataFrame:
    """Score rows: proposed code and the model's probability for it."""
    pipeline, labels = model
    scored = pipeline.transform(rows)
    decoded = IndexToString(inputCol="prediction", outputCol="proposed_code", labels=labels).transform(scored)
    return decoded.withColumn("confidence", F.array_max(vector_to_array("probability")))


def expense_code_classifier(expn: DataFrame) -> DataFrame:
    """Proposed codes for every expenditure row without one."""
    prepared = with_code_text(expn)
    model = train(prepared.where(F.col("code").isNotNull()))
    uncoded = prepared.where(F.col("code").isNull())
    return propose(model, uncoded).select("filing_id", "amend_id", "line_item", "tran_id", "expn_dscr",
                                          "proposed_code", "confidence")


def expense_code_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expense_code_classifier(tb.read_table(spark, data_dir, "expn"))
