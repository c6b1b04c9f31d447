"""Classification of tenders into product markets using only their titles."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import market, tender_year
from bidledger.models import LAST_TRAINING_YEAR
from bidledger.models.features import is_dated_up_to
from bidledger.operators.entities import aggregate_by_tender
from bidledger.operators.totals import filter_not_null
from bidledger.storage.workspace import materialize_measuring

NUM_WORD_FEATURES = 2**16


def classify_market_from_title(
    rows: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the ``predicted_market`` and actual market of each titled tender outside the training set.

    Uses complement naive Bayes (Rennie et al., 2003), which is robust to class imbalance, on the distinct
    words of the full title. Words are hashed and there are at most 100 markets, so training takes one
    pass and model size does not depend on the data.
    """
    tenders = aggregate_by_tender(
        rows, "tender_title", "tender_maincpv", tender_year=tender_year()
    )
    is_training = F.col("market").isNotNull() & is_dated_up_to(last_training_year)
    tenders, metrics = materialize_measuring(
        filter_not_null(tenders, "tender_title").withColumn("market", market()),
        markets=F.sort_array(F.collect_set(F.when(is_training, F.col("market")))),
    )
    markets = F.lit(list(metrics["markets"])).cast("array<string>")

    words = F.regexp_extract_all(
        F.lower("tender_title"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0
    )
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
    )
    features_df = hasher.transform(tenders.withColumn("words", words))
    scoring_df = features_df.filter(~is_training)
    if len(metrics["markets"]) > 1:
        label = (F.array_position(markets, F.col("market")) - 1).cast("double")
        training_df = features_df.filter(is_training).withColumn("label", label)
        predictions = (
            NaiveBayes(modelType="complement").fit(training_df).transform(scoring_df)
        )
    else:
        predictions = scoring_df.withColumn("prediction", F.lit(0))
    predicted_market = F.get(markets, F.col("prediction").cast("int")).alias(
        "predicted_market"
    )
    return predictions.select("tender_id", "market", predicted_market)
