"""Renewal churn: the chance that a subscriber does not renew within the next month.

Features per subscriber come from aggregations over its renewals up to a cutoff
day.  A logistic regression (Spark MLlib, trained on the executors) learns from a
cutoff early enough that the following month's outcome is known, and scores every
subscriber as of the last day of the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["RENEWALS", "DAYS_SINCE_LAST", "MEAN_GAP_DAYS", "TENURE_DAYS", "AMOUNT"]
HORIZON_DAYS = 30


def renewal_days(renewals: DataFrame) -> DataFrame:
    """One row per renewal: subscriber, day and amount (copies of a transaction collapsed)."""
    return renewals.dropDuplicates(["SENDER_MSISDN", "TRANSACTION_ID"]).select(
        "SENDER_MSISDN",
        F.to_date("TRANSACTION_DATE_TIME").alias("DAY"),
        F.coalesce(F.col("TRANSACTION_AMOUNT").cast("double"), F.lit(0.0)).alias("AMOUNT"),
    )


def features(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Per subscriber with a renewal up to ``as_of``: count, recency, mean gap, tenure, amount."""
    cut = F.lit(as_of)
    agg = days.where(F.col("DAY") <= cut).groupBy("SENDER_MSISDN").agg(
        F.count(F.lit(1)).alias("RENEWALS"),
        F.min("DAY").alias("FIRST_DAY"),
        F.max("DAY").alias("LAST_DAY"),
        F.sum("AMOUNT").alias("AMOUNT"),
    )
    span = F.datediff("LAST_DAY", "FIRST_DAY").cast("double")
    return agg.select(
        "SENDER_MSISDN",
        F.col("RENEWALS").cast("double").alias("RENEWALS"),
        F.datediff(cut, "LAST_DAY").cast("double").alias("DAYS_SINCE_LAST"),
        F.when(F.col("RENEWALS") > 1, span / (F.col("RENEWALS") - 1)).otherwise(F.lit(float(HORIZON_DAYS))).alias("MEAN_GAP_DAYS"),
        F.datediff(cut, "FIRST_DAY").cast("double").alias("TENURE_DAYS"),
        F.log1p(F.greatest(F.col("AMOUNT"), F.lit(0.0))).alias("AMOUNT"),
    )


def labels(days: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Subscribers who renewed within ``horizon`` days after ``as_of`` (the others churned)."""
    window = (F.col("DAY") > F.lit(as_of)) & (F.col("DAY") <= F.lit(as_of + dt.timedelta(days=horizon)))
    return days.where(window).select("SENDER_MSISDN").distinct().withColumn("renewed", F.lit(1))


def labelled(days: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Features at ``as_of`` with ``label`` = 1.0 when the subscriber did not renew in the horizon."""
    return (
        features(days, as_of)
        .join(labels(days, as_of, horizon), "SENDER_MSISDN", "left")
        .withColumn("label", F.when(F.col("renewed").isNull(), 1.0).otherwise(0.0))
        .drop("renewed")
    )


def fit(train: DataFrame) -> PipelineModel:
    """Scaled features -> logistic regression."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``CHURN_SCORE``, the predicted probability of not renewing."""
    scored = model.transform(rows)
    return scored.withColumn("CHURN_SCORE", vector_to_array("probability")[1]).drop("raw", "features", "rawPrediction", "probability", "prediction")


def churn_scores(days: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Train at ``as_of - horizon`` (outcome known) and score every subscriber at ``as_of``."""
    model = fit(labelled(days, as_of - dt.timedelta(days=horizon), horizon))
    out = score(model, features(days, as_of))
    return out.select("SENDER_MSISDN", *FEATURES, "CHURN_SCORE", F.lit(as_of).alias("AS_OF"))
