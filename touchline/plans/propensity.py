"""Propensity of open leads to become won sales, from last-touch channel features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import config
from touchline.functions import expressions as X
from touchline.operators.joins import HOT_KEY_ROWS, split_lookup_join
from touchline.operators.touch import last_touch
from touchline.sources.storage import cut_lineage

CATEGORICAL = ("touch_source", "touch_medium", "touch_campaign")
CLOSED_STATUSES = (config.WON_STATUS, config.LOST_STATUS)
HASHED_FEATURES = 1 << 14


def lead_features(sessions: DataFrame, leads: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each lead with its visitor's last paid touch: channel, and hours from touch to lead.

    A visitor without a paid visit, or whose last paid visit came after the
    lead, gets the category ``(none)`` and a delay of 0 with ``touched`` 0.
    Leads of visitors with more than ``hot_key_rows`` leads look up their
    touch through a broadcast (:func:`split_lookup_join`).
    """
    touch = last_touch(sessions).select(
        "visitor_id",
        F.col("visit_date").alias("touch_time"),
        F.coalesce(F.lower("source"), F.lit("(none)")).alias("touch_source"),
        F.coalesce(F.col("medium"), F.lit("(none)")).alias("touch_medium"),
        F.coalesce(F.col("campaign"), F.lit("(none)")).alias("touch_campaign"),
    )
    joined = split_lookup_join(leads, touch, "visitor_id", hot_key_rows)
    before = F.col("touch_time").isNotNull() & F.col("created_at").isNotNull() & (F.col("touch_time") <= F.col("created_at"))
    return joined.select(
        "visitor_id",
        "lead_id",
        "status_id",
        *[F.when(before, F.col(c)).otherwise(F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.when(before, F.lit(1.0)).otherwise(F.lit(0.0)).alias("touched"),
        F.when(before, F.log1p(X.hours_between("touch_time", "created_at"))).otherwise(F.lit(0.0)).alias("log_delay_hours"),
    )


def sale_model() -> Pipeline:
    """Hashed channel features plus delay, into a regularised logistic regression.

    Hashing bounds the number of features, however many campaign names there are.
    """
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, "touched", "log_delay_hours"], outputCol="features", numFeatures=HASHED_FEATURES)
    regression = LogisticRegression(featuresCol="features", labelCol="won", regParam=0.01, maxIter=50)
    return Pipeline(stages=[hasher, regression])


def closed_leads(features: DataFrame) -> DataFrame:
    return features.where(F.col("status_id").isin(*CLOSED_STATUSES)).withColumn(
        "won", (F.col("status_id") == config.WON_STATUS).cast("double")
    )


def lead_sale_propensity(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Fit on closed leads (won or lost status) and score every open lead.

    ``leads`` has one current row per lead (see :mod:`touchline.operators.leads`).
    Training and scoring run as distributed Spark ML jobs; only the fitted
    coefficients live on the driver.
    """
    features = cut_lineage(lead_features(sessions, leads))
    model = sale_model().fit(closed_leads(features))
    open_leads = features.where(~F.col("status_id").isin(*CLOSED_STATUSES) | F.col("status_id").isNull())
    scored = model.transform(open_leads)
    return scored.select(
        "lead_id", "visitor_id", "status_id", vector_to_array("probability")[1].alias("won_probability")
    )
