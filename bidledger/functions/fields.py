"""Column expressions derived from individual export fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_CALL = "tender_publications_firstcallfortenderdate"


def parse_yes_no(column: str) -> Column:
    """Parse exactly ``yes`` or ``no`` as a boolean, otherwise null. A cast would also accept ``YES``."""
    return F.when(F.col(column) == "yes", True).when(F.col(column) == "no", False)


def tender_year(column: str = "tender_year") -> Column:
    """Extract the calendar year, which the export stores as a timestamp independent of the award date."""
    return F.year(column)


def award_date(column: str = "tender_awarddecisiondate") -> Column:
    """Return the award decision date without validating its year."""
    return F.to_date(column)


def market(column: str = "tender_maincpv") -> Column:
    """Return the product market: the first two characters of the CPV code, or null unless both are digits."""
    return F.when(F.col(column).rlike("^[0-9]{2}"), F.substring(column, 1, 2))


def is_winning() -> Column:
    """Check whether the row belongs to a winning bid. The result is never null."""
    return F.col("bid_iswinning").eqNullSafe("yes")


def advertisement_days() -> Column:
    """Return the number of calendar days from the first call for bids to the bid deadline."""
    return F.datediff("tender_biddeadline", FIRST_CALL)


def decision_days() -> Column:
    """Return the number of calendar days from the bid deadline to the award decision."""
    return F.datediff("tender_awarddecisiondate", "tender_biddeadline")
