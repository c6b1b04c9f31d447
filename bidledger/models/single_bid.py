"""Prediction of single-bid lots from features available when the call for tenders is published."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import (
    FIRST_CALL,
    advertisement_days,
    market,
    tender_year,
)
from bidledger.functions.money import to_money
from bidledger.models import LAST_TRAINING_YEAR
from bidledger.models.features import cross_features, log_bucket, with_features
from bidledger.operators.entities import LOT_KEY, aggregate_by_key
from bidledger.storage.workspace import materialize_measuring, unique_folder_path

NUM_FEATURES = 2**13
CALL_TIME_COLUMNS = (
    "tender_country",
    "tender_proceduretype",
    "tender_supplytype",
    "tender_maincpv",
    "buyer_buyertype",
    "lot_selectionmethod",
    "tender_biddeadline",
    FIRST_CALL,
)


def predict_single_bid(
    rows: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the single-bid probability (``score``) and actual outcome of each lot after ``last_training_year``.

    Scores come from a logistic regression. If the training set is empty or has only one class, every lot
    gets the smoothed base rate.
    """
    lots = aggregate_by_key(
        rows,
        LOT_KEY,
        *CALL_TIME_COLUMNS,
        "lot_bidscount",
        tender_year=tender_year(),
        estimate=to_money("tender_estimatedprice_eur"),
        lot_estimate=to_money("lot_estimatedprice_eur"),
    )
    lots = lots.filter(F.col("lot_bidscount") >= 1).withColumn(
        "single_bid", F.col("lot_bidscount") == 1
    )
    is_training = F.col("tender_year") <= last_training_year
    lots, metrics = materialize_measuring(
        lots,
        lots=F.count_if(is_training),
        single=F.count_if(is_training & F.col("single_bid")),
    )
    if not 0 < metrics["single"] < metrics["lots"]:
        base_rate = (metrics["single"] + 1) / (metrics["lots"] + 2)
        return lots.filter(~is_training).select(
            *LOT_KEY, "single_bid", F.lit(base_rate).alias("score")
        )

    features_df = with_features(lots, _predictors(), NUM_FEATURES)
    training_df = features_df.filter(is_training).withColumn(
        "label", F.col("single_bid").cast("double")
    )
    # Save and reload the model to drop its training summary, which cannot be serialized for the scoring tasks.
    model_path = unique_folder_path(rows.sparkSession, "single-bid-model")
    LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(training_df).save(
        model_path
    )
    model = LogisticRegressionModel.load(model_path)
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(features_df.filter(~is_training)).select(
        *LOT_KEY, "single_bid", score
    )


def _predictors() -> dict[str, Column]:
    return {
        "country": cross_features(F.col("tender_country")),
        "procedure": cross_features(F.col("tender_proceduretype")),
        "purchase": cross_features(F.col("tender_supplytype")),
        "market": cross_features(market()),
        "buyer": cross_features(F.col("buyer_buyertype")),
        "selection": cross_features(F.col("lot_selectionmethod")),
        "estimate": cross_features(
            log_bucket(F.coalesce("lot_estimate", "estimate"), 10.0)
        ),
        "notice": cross_features(log_bucket(advertisement_days(), 2.0)),
    }
