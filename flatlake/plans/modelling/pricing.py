"""Predict a flat's sale price from its location and features.

The model is a ridge regression on log price, so feature effects are multiplicative. Categorical features are
target encoded using each level's smoothed mean premium in the training set. The level statistics are kept in
a DataFrame and joined to the input rows, so high-cardinality features such as district are supported.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    date_sub,
    exp,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from flatlake.functions.listings import (
    amenity_count,
    floor_class,
    is_sale,
    nearby_count,
)
from flatlake.functions.numbers import signed_log
from flatlake.operators.joins import lookup
from flatlake.operators.quantiles import medians, quantiles
from flatlake.schema import CATEGORY_COLUMNS
from flatlake.session import run_concurrently
from flatlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Target encoding smoothing: each level's premium is shrunk towards a prior weighted as this many rows.
_PRIOR_ROWS = 3
_RIDGE_REG_PARAM = 0.005

# Model features: log-scaled numeric columns, two counts and categorical columns.
_LOG_SCALED_COLUMNS = (
    "total_area_m2",
    "floor",
    "total_floors",
    "age",
    "ceiling_height",
)
_NUMERIC_FEATURES = (
    *(f"log_{name}" for name in _LOG_SCALED_COLUMNS),
    "amenity_count",
    "nearby_count",
)
_CATEGORICAL_FEATURES = (
    "region",
    "rooms",
    "seller_type",
    *CATEGORY_COLUMNS,
    "furnished",
    "commission",
    "negotiable",
    "near_metro_mentioned",
    "district",
    "floor_class",
)


class HoldoutResult(NamedTuple):
    """Price predictions for the holdout set, and a single row of model and baseline error metrics."""

    predictions: DataFrame
    errors: DataFrame


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model: numeric column ranges and means, target encoding statistics and the regression."""

    ranges: Row
    levels: DataFrame
    regression: PipelineModel

    def predict(self, inputs: DataFrame) -> DataFrame:
        """Add ``predicted_price_usd``, clamped to the training price range, to rows from ``build_model_inputs``."""
        predictions = self.regression.transform(
            _with_target_encoding(_impute_and_clamp(inputs, self.ranges), self.levels)
        )
        price = exp(_clamp(col("prediction"), self.ranges["log_price"]))
        return predictions.select(
            *inputs.drop("levels").columns, price.alias("predicted_price_usd")
        )


def build_model_inputs(listings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the unique key ``seq``, the passthrough columns, the numeric features and the categorical ``levels``."""
    derived_features = {
        "district": ["region", "district"],
        "floor_class": [floor_class()],
    }
    return listings.select(
        "seq",
        *passthrough_columns,
        array(
            *(
                concat_ws("/", *derived_features.get(name, [name]))
                for name in _CATEGORICAL_FEATURES
            )
        ).alias("levels"),
        *(
            signed_log(col(name).cast("double")).alias(f"log_{name}")
            for name in _LOG_SCALED_COLUMNS
        ),
        amenity_count().alias("amenity_count"),
        nearby_count().alias("nearby_count"),
    )


def train_price_model(training: DataFrame) -> PriceModel | None:
    """Fit the model on rows from ``build_model_inputs`` with a positive ``price_usd``; return None if there are none."""
    labelled = training.withColumn("log_price", F.log("price_usd"))
    ranges = labelled.agg(
        *(
            struct(
                F.min(name).alias("low"),
                avg(name).alias("mean"),
                F.max(name).alias("high"),
            ).alias(name)
            for name in ("log_price", *_NUMERIC_FEATURES)
        )
    ).first()
    if ranges["log_price"].mean is None:
        return None
    imputed = _impute_and_clamp(labelled, ranges)
    level_stats = materialize(_compute_level_stats(imputed, ranges), "level-sums")
    stages = [
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES], outputCol="features"
        ),
        LinearRegression(
            labelCol="log_price", regParam=_RIDGE_REG_PARAM, solver="normal"
        ),
    ]
    features = materialize(
        _with_target_encoding(imputed, level_stats), "price-features"
    )
    return PriceModel(ranges, level_stats, Pipeline(stages=stages).fit(features))


def predict_holdout_prices(extract: DataFrame, holdout_days: int = 20) -> HoldoutResult:
    """Train on older sale listings, predict prices for the last ``holdout_days`` and log model and baseline errors.

    Older rows of holdout listings are excluded from training to prevent target leakage. The baseline
    always predicts the median training price. Errors are absolute differences relative to the asking price.
    """
    spark = extract.sparkSession
    sales = extract.filter(is_sale() & (col("price_usd") > 0))
    latest_scrape_date = sales.agg(F.max("date_scraped")).first()[0]
    is_holdout = col("date_scraped") > date_sub(lit(latest_scrape_date), holdout_days)
    holdout = build_model_inputs(sales.filter(is_holdout), "listing_id", "price_usd")
    holdout_ids = materialize(
        holdout.select("listing_id").dropna().distinct(), "held-out-ids"
    )
    training_sales = lookup(
        sales.filter(~is_holdout),
        holdout_ids,
        ["listing_id"],
        "left_anti",
        row_key=["seq"],
    )
    training = materialize(
        build_model_inputs(training_sales, "price_usd"), "price-training"
    )

    model, baseline = run_concurrently(
        spark,
        lambda: train_price_model(training),
        lambda: quantiles(training, [], "price_usd", {"price": 0.5}).first(),
    )
    if model is None:
        scored = holdout.withColumn(
            "predicted_price_usd", lit(None).cast("double")
        ).limit(0)
    else:
        scored = model.predict(holdout)
    predictions = materialize(
        scored.select("seq", "listing_id", "price_usd", "predicted_price_usd"),
        "predictions",
    )
    errors = materialize(
        _median_errors(predictions, baseline.price if baseline else None),
        "prediction-errors",
    )
    if metrics := errors.first():
        log.info(
            "median error on %d held-out rows: model %.3f, baseline %.3f", *metrics
        )
    return HoldoutResult(predictions, errors)


def _median_errors(predictions: DataFrame, baseline_price: float | None) -> DataFrame:
    actual = col("price_usd")
    prediction_exprs = {
        "model_error": col("predicted_price_usd"),
        "baseline_error": lit(baseline_price),
    }
    errors = predictions.withColumns(
        {
            name: F.abs(predicted - actual) / actual
            for name, predicted in prediction_exprs.items()
        }
    )
    metrics = medians(errors, [], {f"median_{name}": name for name in prediction_exprs})
    return metrics.withColumnRenamed("row_count", "held_out_rows")


def _explode_levels(inputs: DataFrame) -> DataFrame:
    return inputs.select(
        *inputs.drop("levels").columns, posexplode("levels").alias("category", "level")
    )


def _compute_level_stats(labelled: DataFrame, ranges: Row) -> DataFrame:
    """Compute each level's count (``rows``) and its sum of mean-centred log price per square metre (``premium``)."""
    centred_price, centred_area = (
        col(name) - (ranges[name].mean or 0.0)
        for name in ("log_price", "log_total_area_m2")
    )
    # Round so a level shared by all rows gets exactly zero premium; the regression would amplify floating-point noise.
    premium = F.round(avg(centred_price - centred_area), 6) * count("*")
    return (
        _explode_levels(labelled)
        .groupBy("category", "level")
        .agg(count("*").alias("rows"), premium.alias("premium"))
    )


def _with_target_encoding(inputs: DataFrame, level_stats: DataFrame) -> DataFrame:
    """Replace ``levels`` with one target-encoded column per categorical feature.

    Unseen levels are encoded as zero, except districts, which fall back to their region's premium.
    """

    def encode_feature(name: str) -> Column:
        matches_feature = col("category") == _CATEGORICAL_FEATURES.index(name)
        premium_sum, row_count = (
            zeroifnull(F.max(when(matches_feature, col(column))))
            for column in ("premium", "rows")
        )
        prior = encode_feature("region") if name == "district" else 0.0
        return (premium_sum + _PRIOR_ROWS * prior) / (row_count + _PRIOR_ROWS)

    joined = lookup(
        _explode_levels(inputs),
        level_stats,
        ["category", "level"],
        "left",
        row_key=["seq"],
    )
    return joined.groupBy(*inputs.drop("levels").columns).agg(
        *(encode_feature(name).alias(name) for name in _CATEGORICAL_FEATURES)
    )


def _impute_and_clamp(inputs: DataFrame, ranges: Row) -> DataFrame:
    """Impute nulls with the training mean and clamp numeric features to their training range."""
    return inputs.withColumns(
        {
            name: _clamp(coalesce(name, lit(ranges[name].mean or 0.0)), ranges[name])
            for name in _NUMERIC_FEATURES
        }
    )


def _clamp(value: Column, bounds: Row) -> Column:
    return least(greatest(value, lit(bounds.low)), lit(bounds.high))
