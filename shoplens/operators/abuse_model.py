"""A coupon-abuse score per device, learned from the risk team's verdicts.

Features are per-device counts from its posts: volume, coupon share,
distinct accounts, clicks and spread over days. A logistic regression on
standardised log-counts (Spark ML) is trained on reviewed devices and
scores every active device. Training data is one row per reviewed device,
so it is small next to the posts; the feature step is one partial
aggregation over the posts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.alerts import latest_verdicts
from shoplens.session import stored

COUNT_FEATURES = ["posts", "startups", "coupons", "clicks", "carts", "accounts",
                  "coupon_accounts", "coupon_items", "active_days", "max_hour_posts"]
RATIO_FEATURES = ["coupon_share", "accounts_per_post", "click_share"]
FEATURES = [*COUNT_FEATURES, *RATIO_FEATURES]


def device_features(activity: DataFrame, events: DataFrame) -> DataFrame:
    """One row per device that posted a startup or event, with FEATURES.

    ``activity`` is startups and events (post_id, kind, mid, uid, evid, ts,
    log_date); ``events`` the typed events (for item ids)."""
    coupon = F.col("evid") == "coupon"
    base = activity.groupBy("mid").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("kind") == "startup", 1)).alias("startups"),
        F.count(F.when(coupon, 1)).alias("coupons"),
        F.count(F.when(F.col("evid") == "clickItem", 1)).alias("clicks"),
        F.count(F.when(F.col("evid") == "addCart", 1)).alias("carts"),
        F.countDistinct("uid").alias("accounts"),
        F.countDistinct(F.when(coupon, F.col("uid"))).alias("coupon_accounts"),
        F.countDistinct("log_date").alias("active_days"))
    hourly = (activity.groupBy("mid", F.floor(F.col("ts") / 3_600_000).alias("h"))
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("mid").agg(F.max("n").alias("max_hour_posts")))
    items = (events.where(F.col("evid") == "coupon").groupBy("mid")
             .agg(F.countDistinct("itemid").alias("coupon_items")))
    feats = (base.join(hourly, "mid", "left").join(items, "mid", "left")
             .fillna(0, ["coupon_items", "max_hour_posts"]))
    return feats.select(
        "mid",
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in COUNT_FEATURES],
        (F.col("coupons") / F.col("posts")).alias("coupon_share"),
        (F.col("accounts") / F.col("posts")).alias("accounts_per_post"),
        (F.col("clicks") / F.col("posts")).alias("click_share"))


def labelled(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Features of reviewed devices with ``label`` (latest verdict)."""
    verdicts = latest_verdicts(reviews).select("mid", F.col("is_abuse").cast("double").alias("label"))
    return features.join(verdicts, "mid")


def pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features",
                           withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label",
                               regParam=0.01, maxIter=100)
    return Pipeline(stages=[assemble, scale, model])


def fit(train: DataFrame):
    return pipeline().fit(train)


def score(model, features: DataFrame) -> DataFrame:
    """mid, score: the model's probability of abuse."""
    scored = model.transform(features)
    return scored.select("mid", vector_to_array("probability")[1].alias("score"))


def abuse_scores(activity: DataFrame, events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Train on reviewed devices and score every active device."""
    # One row per device, used twice (fit, score): materialise it once.
    feats = stored(device_features(activity, events))
    model = fit(labelled(feats, reviews))
    return score(model, feats)
