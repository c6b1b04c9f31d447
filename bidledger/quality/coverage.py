"""Export coverage checks. A run skips failed downloads, so gaps must be inferred from the loaded data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import tender_year
from bidledger.operators.entities import COUNTRY_YEAR, aggregate_by_tender
from bidledger.operators.totals import filter_not_null


def find_coverage_gaps(df: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find years within each country's year range with under ``min_share`` of its median tender count.

    ``usual_tenders`` is the median over the years in which the country has at least one tender. Years with
    no tenders are also reported.
    """
    tenders = aggregate_by_tender(df, "tender_country", tender_year=tender_year())
    counts = filter_not_null(tenders, *COUNTRY_YEAR).groupBy(*COUNTRY_YEAR).count()
    expected = (
        counts.groupBy("tender_country")
        .agg(
            F.sequence(F.min("tender_year"), F.max("tender_year")).alias("years"),
            F.median("count").alias("usual_tenders"),
        )
        .select(
            "tender_country", F.explode("years").alias("tender_year"), "usual_tenders"
        )
    )
    return (
        expected.join(counts, list(COUNTRY_YEAR), "left")
        .select(*COUNTRY_YEAR, F.zeroifnull("count").alias("tenders"), "usual_tenders")
        .filter(F.col("tenders") < min_share * F.col("usual_tenders"))
    )
