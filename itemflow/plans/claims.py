"""A claim-probability model over policy attributes (Spark ML; training and scoring distributed).

Rows are the policy cars with a valid key.  Policies whose id ends in 0 or 1 are held out:
they are scored but never trained on, so the holdout measures the model honestly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.numbers import decimal_text_to_double
from itemflow.operators.keys import VALID, tag_keys
from itemflow.plans.policies import POLICY_KEY
from itemflow.sources.tables import read_table

NUMERIC = ["policy_tenure", "age", "make"]
CATEGORICAL = ["model_code", "segment_code"]


def is_holdout(policy_id: str = "policy_id"):
    return F.col(policy_id).rlike("[01]$")


def claim_features(policies: DataFrame) -> DataFrame:
    """Valid-key policy cars with model features: numbers as doubles, codes normalised.

    Ages enter by their logarithm, so that an absurd one does not outweigh all others.
    """
    valid = tag_keys(policies, POLICY_KEY).filter(F.col("status") == VALID)
    return valid.select(
        *POLICY_KEY, "is_claim",
        F.col("policy_tenure").cast("double").alias("policy_tenure"),
        decimal_text_to_double(F.col("age_of_car")).alias("age"),
        F.col("make").cast("double").alias("make"),
        F.coalesce(F.upper(F.trim(F.col("model"))), F.lit("?")).alias("model_code"),
        F.coalesce(F.upper(F.trim(F.col("segment"))), F.lit("?")).alias("segment_code"),
    ).withColumn("age", F.signum("age") * F.log1p(F.abs("age")))


def claim_pipeline(seed: int = 7) -> Pipeline:
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC] + [f"{c}_v" for c in CATEGORICAL],
                                outputCol="features")
    # A regularised logistic regression: one distributed pass per iteration, and on these
    # attributes as accurate on the holdout as boosted trees.
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=30, regParam=0.001)
    return Pipeline(stages=[imputer, *indexers, encoder, assembler, model])


def score_claims(features: DataFrame, seed: int = 7) -> DataFrame:
    """Train on non-holdout labelled rows, score every row; probability in [0, 1], never NULL.

    Fitting makes several passes (imputer, indexers, each regression iteration) and scoring one
    more, so the features are checkpointed once to the session's checkpoint folder instead of
    re-running the key check for every pass.  Without rows to train on, every car scores 0.
    """
    from itemflow.runtime import work_root
    work_root(features.sparkSession)
    features = features.checkpoint(eager=True)
    train = features.filter(~is_holdout() & F.col("is_claim").isin(0, 1)).withColumn(
        "label", F.col("is_claim").cast("double"))
    if train.isEmpty():
        return features.select(*POLICY_KEY, F.lit(0.0).alias("claim_probability"), "is_claim")
    model = claim_pipeline(seed).fit(train)
    scored = model.transform(features)
    p = F.coalesce(vector_to_array("probability")[1], F.lit(0.0))
    return scored.select(*POLICY_KEY, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("claim_probability"),
                         "is_claim")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on holdout rows with a known label."""
    rows = scored.filter(is_holdout() & F.col("is_claim").isin(0, 1)).select(
        F.col("claim_probability").alias("rawPrediction"), F.col("is_claim").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(rows)


def claim_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the chance of a claim from policy attributes and score every valid policy car."""
    scored = score_claims(claim_features(read_table(spark, tables_dir, "car_policies")))
    return scored.select(*POLICY_KEY, "claim_probability")
