"""Predict whether a visit ends with an order, with Spark ML.

Features are the rep, the customer, the purpose, the check-in hour and day of
week, the check-in distance and whether there was a fix.  Categorical ids are
hashed into a fixed-width sparse vector (``FeatureHasher``), so the model's
size does not grow with the number of customers or reps.  Visits are split
into training and hold-out sets by a hash of their key, which is stable
across runs and needs no sampling; logistic regression trains with
distributed tree aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.operators.visits import OUTCOMES

ORDER_OUTCOME = "order_placed"
HOLDOUT_PERCENT = 20
HASH_FEATURES = 1 << 14
REG_PARAMS = (0.01, 0.3, 10.0)


def outcome_features(scored: DataFrame) -> DataFrame:
    """Labelled feature columns per current visit with a valid outcome."""
    key_hash = F.abs(F.xxhash64("tenant_id", "id")) % 100
    return (scored.where(F.col("outcome").isin(*OUTCOMES))
            .select("tenant_id", "id",
                    (F.col("outcome") == ORDER_OUTCOME).cast("double").alias("label"),
                    F.concat_ws(":", "tenant_id", F.coalesce(F.col("salesperson_employee_id").cast("string"),
                                                             F.lit("none"))).alias("rep"),
                    F.concat_ws(":", "tenant_id", F.coalesce(F.col("partner_id").cast("string"),
                                                             F.lit("none"))).alias("customer"),
                    F.coalesce("purpose", F.lit("none")).alias("purpose_value"),
                    F.hour("check_in").cast("string").alias("hour"),
                    F.dayofweek("check_in").cast("string").alias("weekday"),
                    F.log1p(F.col("distance_m")).alias("log_distance"),
                    F.col("has_fix").cast("double").alias("fix"),
                    F.when(key_hash < HOLDOUT_PERCENT, F.lit("holdout")).otherwise(F.lit("train"))
                    .alias("split")))


def train_outcome_model(features: DataFrame) -> PipelineModel:
    """Logistic regression on hashed features; the regularisation strength is
    chosen on a validation part of the training split by log loss, so a
    feature set without signal falls back to the base rate instead of overfitting."""
    hasher = FeatureHasher(inputCols=["rep", "customer", "purpose_value", "hour", "weekday",
                                      "log_distance", "fix"],
                           outputCol="features", numFeatures=HASH_FEATURES)
    lr = LogisticRegression(maxIter=25, elasticNetParam=0.0)
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_PARAMS).build()
    tuned = TrainValidationSplit(estimator=Pipeline(stages=[hasher, lr]), estimatorParamMaps=grid,
                                 evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
                                 trainRatio=0.8, seed=17, parallelism=len(REG_PARAMS))
    return tuned.fit(features.where(F.col("split") == "train")).bestModel


def visit_outcome_predictions(scored: DataFrame) -> DataFrame:
    """Train on the training split and score every labelled visit.

    Returns tenant_id, id, split, label, p_order (probability of an order)
    and predicted (0/1).
    """
    features = outcome_features(scored)
    model = train_outcome_model(features)
    return (model.transform(features)
            .select("tenant_id", "id", "split", "label",
                    vector_to_array("probability")[1].alias("p_order"),
                    F.col("prediction").alias("predicted")))


def holdout_quality(predictions: DataFrame) -> DataFrame:
    """Hold-out accuracy next to the accuracy of always predicting the majority."""
    h = predictions.where(F.col("split") == "holdout")
    return h.agg(F.count("*").alias("n"),
                 F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
                 F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_accuracy"),
                 F.avg("label").alias("order_rate"), F.avg("p_order").alias("mean_p_order"))
