import os

from pyspark.sql import functions as F

from itemflow.plans import claims as M
from itemflow.plans import policies as P
from itemflow.sources.tables import read_table


def test_scores_every_valid_car_within_bounds(spark, tables):
    got = M.claim_model(spark, tables)
    valid = P.policy_key_check(spark, tables).filter("status = 'valid'")
    assert got.count() == valid.count()
    assert got.filter(F.col("claim_probability").isNull() | (F.col("claim_probability") < 0)
                      | (F.col("claim_probability") > 1)).count() == 0


def test_holdout_quality_at_larger_scale(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = M.score_claims(M.claim_features(read_table(spark, tables, "car_policies")))
    claims = scored.filter(M.is_holdout() & (F.col("is_claim") == 1)).count()
    assert claims >= 200
    assert M.holdout_auc(scored) >= 0.60


def test_holdout_rows_are_not_trained_on(spark):
    # Made-up policies: the holdout carries a label pattern the model must not learn.
    rows = []
    for i in range(400):
        pid = f"ID{i:010d}"
        holdout = pid[-1] in "01"
        claim = (i % 2) if holdout else int(i % 7 == 0)
        rows.append((pid, "0.5", float(i % 13), i % 5 + 1, "M1", claim, "A"))
    df = spark.createDataFrame(rows, P.POLICY_SCHEMA)
    turned = df.withColumn("is_claim", F.when(M.is_holdout(), 1 - F.col("is_claim")).otherwise(F.col("is_claim")).cast("int"))
    scores = [{r.policy_id: round(r.claim_probability, 6) for r in M.score_claims(M.claim_features(d)).collect()}
              for d in (df, turned.to(df.schema))]
    assert len(scores[0]) == 400
    assert scores[0] == scores[1]  # the holdout's labels make no difference


def test_without_known_claims_every_car_scores_zero(spark):
    # Made-up policies whose claims are unknown.
    df = spark.createDataFrame([(f"ID{i}", "0.5", 1.0, 1, "M1", None, "A") for i in range(5)], P.POLICY_SCHEMA)
    assert [r.claim_probability for r in M.score_claims(M.claim_features(df)).collect()] == [0.0] * 5
    assert M.score_claims(M.claim_features(df.limit(0))).count() == 0


def test_one_kind_of_outcome_is_enough_to_score(spark):
    # Made-up policies without a claim, one of them with no age or make at all.
    rows = [(f"ID{i}5", "0.5", 1.0, 1, "M1", 0, "A") for i in range(5)]
    scores = M.score_claims(M.claim_features(spark.createDataFrame(rows, P.POLICY_SCHEMA))).collect()
    assert len(scores) == 5 and all(0 <= r.claim_probability < 0.5 for r in scores)
