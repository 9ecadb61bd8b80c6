"""Jobs that train models on the shop's history. Each publishes quality metrics alongside its result."""

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.functions.clock import timestamp_lit
from tillflow.learning import demand, late_delivery, segments
from tillflow.learning.recommendations import Recommender
from tillflow.model.policy import EXPORT_TIME
from tillflow.operators.orders import join_order_lines, filter_by_status
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import open_shop

# By default, the export's last quarter (last four weeks for the forecast) is held out for model evaluation.
HOLDOUT_START = datetime(2024, 10, 1)
FORECAST_START = date(2024, 12, 4)


def recommend_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
    count: int = 10,
) -> DataFrame:
    """Recommend products that each customer hasn't bought yet, training on purchases before `cutoff`."""
    shop = open_shop(spark, input_dir)
    purchases = join_order_lines(shop["shop_orders"], shop["order_detail"]).join(
        shop["products"], "product_id"
    )
    is_before_cutoff = col("order_date") < timestamp_lit(cutoff)
    model = Recommender(purchases.where(is_before_cutoff))
    draft = shop.draft(output_dir)
    recommendations = draft.write("recommendations", model.recommend(count))
    holdout = purchases.where(~is_before_cutoff)
    draft.commit(
        quality=model.hit_counts(
            holdout, model=recommendations, popular=model.popular_lists(count)
        )
    )
    return recommendations


def predict_late_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each shipment ordered at or after `cutoff` misses its estimated date.

    The model is trained on shipments delivered before `cutoff` and saved with the snapshot, whose notes record
    its path. Pass that path as `model_dir` to reuse the model.
    """
    shop = open_shop(spark, input_dir)
    shipments = late_delivery.build_shipment_features(
        shop["deliveries"], shop["shop_orders"]
    )
    is_before_cutoff = col("order_date") < timestamp_lit(cutoff)
    draft = shop.draft(output_dir)
    draft.notes["model_dir"] = model_dir or draft.path("late_delivery_model")
    if model_dir:
        model = PipelineModel.load(model_dir)
    else:
        model = late_delivery.train(
            shipments.where(is_before_cutoff & (col("delivered_date") < cutoff.date()))
        )
        model.save(draft.notes["model_dir"])
    predictions = late_delivery.score(model, shipments.where(~is_before_cutoff))
    predictions = draft.write(
        "late_risks",
        predictions.select("delivery_id", "order_id", "late_probability", "late"),
    )
    draft.commit(quality=late_delivery.quality(predictions))
    return predictions.drop("late")


def customer_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = EXPORT_TIME,
    count: int = 5,
) -> DataFrame:
    """Cluster customers by the recency, frequency and monetary value (RFM) of their received orders."""
    shop = open_shop(spark, input_dir)
    rfm_features = segments.compute_rfm_features(
        filter_by_status(shop["shop_orders"], "received"),
        shop["order_detail"],
        timestamp_lit(clock),
    )
    draft = shop.draft(output_dir)
    segmented = draft.write(
        "customer_segments", segments.assign_segments(rfm_features, count)
    )
    draft.commit(segment_profiles=segments.segment_profiles(segmented))
    return segmented


def forecast_category_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Forecast each category's daily demand for stock planning, training only on orders before `first_day`."""
    shop = open_shop(spark, input_dir)
    lines = join_order_lines(shop["shop_orders"], shop["order_detail"])
    daily_demand = materialize(
        demand.aggregate_daily_demand(lines, shop["products"], first_day)
    )
    draft = shop.draft(output_dir)
    forecasts = draft.write(
        "demand_forecast", demand.forecast(daily_demand, first_day, days)
    )
    draft.commit(quality=demand.compute_forecast_errors(forecasts))
    return forecasts.drop("baseline_units")
