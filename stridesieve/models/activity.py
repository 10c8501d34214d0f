"""Activity recognition over intervals of phone events."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, least, lit

from stridesieve.functions.rules import magnitude
from stridesieve.functions.times import MIN_EPOCH, MAX_EPOCH
from stridesieve.operators.skew import lookup_join
from stridesieve.operators.timeline import aggregate_as_of
from stridesieve.sources.scratch import materialize

# Per-event expressions, averaged to form an interval's features. ``jolt`` is the magnitude's
# deviation from gravity in milli-g, with impacts clipped. Integers keep the running totals exact.
FEATURE_EXPRESSIONS = {
    "mean_jolt": "jolt",
    "mean_absolute_jolt": "abs(jolt)",
    "mean_square_jolt": "jolt * jolt",
    "moving_share": "int(abs(jolt) > 60)",
    "brisk_share": "int(abs(jolt) > 400)",
    "violent_share": "int(abs(jolt) > 650)",
}
MAX_JOLT = 1200


def interval_features(labels: DataFrame, valid_events: DataFrame) -> DataFrame:
    """Compute ``event_count`` and mean features for each labelled interval that has valid events.

    An interval's totals are the user's running totals at its end minus those before its start, so
    each event is processed at most once regardless of interval length or overlap.
    """
    jolt = least(((magnitude() - 1) * 1000).cast("long"), lit(MAX_JOLT))
    event_features = valid_events.withColumn("jolt", jolt).selectExpr(
        "user_email",
        "event_epoch",
        "1 AS event_count",
        *(f"{sql} AS {name}" for name, sql in FEATURE_EXPRESSIONS.items()),
    )
    label_columns = ["label_id", "start_epoch", "activity"]
    previous_second = f"least(greatest(bound, {MIN_EPOCH}) - 1, {MAX_EPOCH})"
    bounds = (
        labels.filter("user_email IS NOT NULL AND start_epoch < end_epoch")
        .selectExpr("*", "stack(2, start_epoch, -1, end_epoch, 1) AS (bound, sign)")
        .selectExpr(
            *label_columns, "user_email", "sign", f"{previous_second} AS event_epoch"
        )
    )
    join_keys = ["user_email", "event_epoch"]
    running_totals = aggregate_as_of(
        bounds.select(*join_keys).distinct(), event_features, *join_keys, F.sum
    )
    totals = (
        lookup_join(bounds, running_totals, on=join_keys)
        .groupBy(*label_columns)
        .agg(
            *(
                expr(f"sum(sign * {name}) AS {name}")
                for name in ["event_count", *FEATURE_EXPRESSIONS]
            )
        )
    )
    return totals.filter("event_count > 0").selectExpr(
        *label_columns,
        "event_count",
        *(f"{name} / event_count AS {name}" for name in FEATURE_EXPRESSIONS),
    )


def classify_later_intervals(
    features: DataFrame, from_epoch: int, seed: int = 0
) -> DataFrame:
    """Train a decision tree on intervals starting before ``from_epoch`` and classify the rest.

    ``predicted_activity`` is null only if the training set is empty.
    """
    features = materialize(features, "interval-features")
    vectors = VectorAssembler(
        inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
    ).transform(features)
    train_df = vectors.filter(f"start_epoch < {from_epoch} AND activity IS NOT NULL")
    test_df = vectors.filter(f"start_epoch >= {from_epoch}")

    indexer = StringIndexer(inputCol="activity", outputCol="label").fit(train_df)
    if len(indexer.labels) > 1:
        tree = DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=5, seed=seed)
        test_df = tree.fit(indexer.transform(train_df)).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", lit(0))
    activities = lit(indexer.labels).cast("array<string>")
    predicted = get(activities, col("prediction").cast("int")).alias(
        "predicted_activity"
    )
    return test_df.select("label_id", "event_count", "activity", predicted)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled intervals and the classification accuracy."""
    return predictions.selectExpr(
        "count(activity) AS labelled_intervals",
        "avg(int(activity = predicted_activity)) AS accuracy",
    )
