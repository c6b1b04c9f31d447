"""Price imputation for tenders that have no final price and are therefore missing from the totals."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import market, tender_year
from bidledger.functions.money import final_price, to_money, positive_or_null
from bidledger.models import LAST_TRAINING_YEAR
from bidledger.models.features import cross_features, is_dated_up_to, with_features
from bidledger.operators.entities import LOT_KEY, aggregate_by_key, aggregate_by_tender
from bidledger.storage.workspace import materialize_measuring

NUM_FEATURES = 2**9
OUTLIER_FACTOR = 20
DESCRIPTORS = (
    "tender_country",
    "tender_supplytype",
    "tender_proceduretype",
    "tender_size",
    "tender_maincpv",
)


def estimate_missing_prices(
    rows: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the ``predicted_price`` and actual price, if any, of each tender outside the training set.

    Log price is regressed on the buyer's own estimates and the tender's categorical features; no final or bid
    price is a predictor. The model is then refitted, downweighting tenders whose prediction was off by a factor
    of ``OUTLIER_FACTOR`` or more, so that one-cent prices and 100x data entry errors do not bias it. Each fit
    is a single pass.
    """
    log_price = F.col("label")
    is_training = log_price.isNotNull() & is_dated_up_to(last_training_year)
    train_label = F.when(is_training, log_price)
    tenders, metrics = materialize_measuring(
        _prepare_tenders(rows), low=F.min(train_label), high=F.max(train_label)
    )
    features_df = with_features(tenders, _predictors(), NUM_FEATURES)
    training_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)

    if metrics["low"] == metrics["high"]:
        predictions = scoring_df.withColumn(
            "prediction", F.lit(metrics["low"]).cast("double")
        )
    else:
        regression = LinearRegression(
            solver="normal", regParam=0.001, weightCol="weight"
        )
        initial_fit = regression.fit(
            training_df.withColumn("weight", F.lit(1.0))
        ).transform(training_df)
        # Outliers keep a small nonzero weight so that the fit still works if every price is an outlier.
        weight = F.when(
            F.abs(log_price - F.col("prediction")) < math.log(OUTLIER_FACTOR), 1.0
        ).otherwise(1e-3)
        predictions = regression.fit(
            initial_fit.withColumn("weight", weight).drop("prediction")
        ).transform(scoring_df)

    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(metrics["low"])), F.lit(metrics["high"])
    )
    return predictions.select(
        "tender_id", "final_price", F.exp(clipped_prediction).alias("predicted_price")
    )


def _prepare_tenders(rows: DataFrame) -> DataFrame:
    """Return each tender's descriptors, its own estimate, and an estimate extrapolated from its lots."""
    tenders = aggregate_by_tender(
        rows,
        *DESCRIPTORS,
        tender_year=tender_year(),
        final_price=final_price(),
        estimate=to_money("tender_estimatedprice_eur"),
    )
    lots = (
        aggregate_by_key(
            rows,
            LOT_KEY,
            estimate=positive_or_null(to_money("lot_estimatedprice_eur")).cast(
                "double"
            ),
        )
        .groupBy("tender_id")
        .agg(
            F.count("*").alias("lots"),
            (F.avg("estimate") * F.count("*")).alias("lots_estimate"),
        )
    )
    price = positive_or_null(F.col("final_price")).cast("double")
    return tenders.join(lots, "tender_id", "left").withColumns(
        {"final_price": price, "label": F.log(price)}
    )


def _predictors() -> dict[str, Column]:
    """Build predictors from the best available estimate, falling back to categorical features if there is none."""
    estimate = positive_or_null(F.col("estimate"))
    lots_estimate = F.when(estimate.isNull(), F.col("lots_estimate"))
    has_no_estimate = estimate.isNull() & lots_estimate.isNull()
    categorical_cols = {name: F.col(name) for name in DESCRIPTORS} | {
        "tender_maincpv": market()
    }
    return {
        "basis": cross_features(
            estimate.isNull(), lots_estimate.isNull(), F.col("tender_size")
        ),
        "estimate": F.log(estimate),
        "lots_estimate": F.log(lots_estimate),
        "lots": F.when(has_no_estimate, F.log("lots")),
        **{
            name: F.when(has_no_estimate, cross_features(column))
            for name, column in categorical_cols.items()
        },
    }
