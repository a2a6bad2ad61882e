"""Client behaviour models, trained with MLlib on one row of aggregated features per key."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.local_time import local_time_literal
from tallyline.plans.bank.records import read_archived_transactions
from tallyline.storage import materialise

DEFAULT_CUTOFF = datetime(2025, 6, 1)

# Lookback windows, in days, for the transaction count features.
_LOOKBACK_DAYS = (7, 30, 60, 90)
_SECONDS_PER_DAY = 86_400


def segment_clients(
    transactions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster keys by transaction count, mean absolute amount and share of debits.

    Counts and amounts are heavy-tailed, so they are log-transformed and standardised for k-means.
    """
    amount = F.col("amount")
    clients = materialise(
        transactions.groupBy("record_key").agg(
            F.count("*").alias("transaction_count"),
            F.avg(F.abs(amount.cast("double"))).alias("mean_size"),
            (F.count_if(amount < 0) / F.count("*")).alias("debit_share"),
        ),
        "client-behaviour",
    )
    features = [F.log("transaction_count"), F.log1p("mean_size"), F.col("debit_share")]
    client_count, means, stddevs = clients.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if not client_count:
        return clients.withColumn("segment", F.lit(0))

    # Treat a feature as constant if it varies only by floating-point noise.
    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    training_data = clients.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    )
    return kmeans.fit(training_data).transform(training_data).drop("features")


def predict_dormancy_risk(
    transactions: DataFrame, cutoff: datetime = DEFAULT_CUTOFF, horizon_days: int = 30
) -> DataFrame:
    """Predict the probability of no transactions in the horizon for each key known at ``cutoff``.

    The model is trained on features from one horizon earlier, whose labels are known by the
    cutoff. Later records only populate the ``dormant`` column, the ground truth for evaluation.
    """
    horizon = timedelta(days=horizon_days)
    activity = transactions.groupBy("record_key").agg(
        _activity_features(cutoff - horizon, horizon).alias("then"),
        _activity_features(cutoff, horizon).alias("now"),
    )
    clients = materialise(
        activity.filter(F.col("now.prior_count") > 0), "client-activity"
    )
    training_data = clients.filter(F.col("then.prior_count") > 0).select(
        array_to_vector(F.col("then.features")).alias("features"),
        F.col("then.dormant").cast("double").alias("label"),
    )

    total_count, dormant_count = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if dormant_count in (0, total_count):
        # A classifier needs both classes; fall back to the Laplace-smoothed base rate.
        probability = F.lit((dormant_count + 1) / (total_count + 2))
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_data)
        probability = _logistic_probability(model, F.col("now.features"))
    return clients.select(
        "record_key", "now.prior_count", "now.dormant", probability.alias("probability")
    )


def _logistic_probability(model: LogisticRegressionModel, features: Column) -> Column:
    """Return the model's predicted probability as a column expression.

    ``model.transform`` serialises the training summary and with it the SparkSession, which cannot
    be serialised once an ``Observation`` has been used.
    """
    terms = (float(weight) * features[i] for i, weight in enumerate(model.coefficients))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _activity_features(cutoff: datetime, horizon: timedelta) -> Column:
    """Aggregate a key's features before ``cutoff`` and its dormancy label for the next horizon."""
    record_time = F.col("record_time")
    before_cutoff = record_time < local_time_literal(cutoff)
    age_days = F.when(
        before_cutoff,
        (local_time_literal(cutoff) - record_time).cast("bigint") / _SECONDS_PER_DAY,
    )
    count = F.count(age_days)
    recency = F.min(age_days)
    tenure = F.max(age_days)
    # Expected number of transactions since the key's last one, at its historical rate.
    expected_count = count * recency / (tenure + 1)
    lookback_counts = [F.count_if(age_days < days) for days in _LOOKBACK_DAYS]
    return F.struct(
        count.alias("prior_count"),
        F.array(
            *map(F.log1p, [count, recency, tenure, expected_count, *lookback_counts])
        ).alias("features"),
        (
            F.count_if(
                ~before_cutoff & (record_time < local_time_literal(cutoff + horizon))
            )
            == 0
        ).alias("dormant"),
    )


def bank_client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's clients into five segments and return them with their features.

    One row per key: its transaction count, mean absolute amount, share of debits, and a
    ``segment`` from 0 to 4 shared with similar clients. Segment ids are unordered.
    """
    return segment_clients(read_archived_transactions(spark, data_dir, "amount"))


def bank_dormancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's risk of making no transactions in June 2025, with the actual outcome.

    Returns one row per key seen before June, for targeting outreach. ``probability`` is based only
    on earlier records, and ``dormant`` is the ground truth for evaluation.
    """
    return predict_dormancy_risk(
        read_archived_transactions(spark, data_dir, "record_time")
    )
