"""Predict which shipments will miss their estimated date, using features available at shipping time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lit,
    log1p,
    lower,
    regexp_extract,
    signum,
    trim,
    weekday,
    when,
)

from tillflow.operators.relational import union_all
from tillflow.sources.scratch import materialize

FEATURES = ("carrier", "log_promised_days", "weekday", "destination")

# Feature hashing handles values unseen in training and keeps the model size fixed.
NUM_HASHED_FEATURES = 2**14


def build_shipment_features(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Build features for deliveries with a matching order and an estimated date. `late` is null until delivery."""
    promised_days = datediff("estimated_date", col("order_date").cast("date"))
    return (
        deliveries.dropna(subset="estimated_date")
        .join(orders, "order_id")
        .select(
            "delivery_id",
            "order_id",
            "order_date",
            "delivered_date",
            coalesce(lower("carrier"), lit("unknown")).alias("carrier"),
            # A signed log transform keeps lead times distinct while limiting the effect of outliers from mistyped dates.
            (signum(promised_days) * log1p(F.abs(promised_days))).alias(
                "log_promised_days"
            ),
            weekday("order_date").cast("string").alias("weekday"),
            lower(trim(regexp_extract("shipping_address", r",([^,]*)\z", 1))).alias(
                "destination"
            ),
            (col("delivered_date") > col("estimated_date"))
            .cast("double")
            .alias("late"),
        )
    )


def train(labelled_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression, aggregating identical samples into weighted rows to keep solver iterations cheap."""
    weighted_df = labelled_df.groupBy(*FEATURES, "late").agg(count("*").alias("weight"))
    # Add one null-feature sample per class so the model is defined even if the data is empty or has only one class.
    labels = labelled_df.sparkSession.range(2, numPartitions=1)
    prior_df = labels.select(
        col("id").cast("double").alias("late"), lit(1).alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    classifier = LogisticRegression(
        labelCol="late", weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    # Sort the rows so that the solver's floating-point sums, and therefore the model, are reproducible.
    training_df = materialize(
        union_all([weighted_df, prior_df]).orderBy(*FEATURES, "late")
    )
    return Pipeline(stages=[hasher, classifier]).fit(training_df)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `late_probability` to shipments."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def quality(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and the predicted and observed late rates for labelled shipments."""
    labelled_df = scored_df.dropna(subset="late")
    auc = BinaryClassificationEvaluator(
        labelCol="late", rawPredictionCol="late_probability"
    ).evaluate(labelled_df)
    return labelled_df.agg(
        count("*").alias("n_labelled"),
        when(F.min("late") < F.max("late"), auc).alias("area_under_roc"),
        avg("late_probability").alias("mean_probability"),
        avg("late").alias("late_share"),
    )
