import pytest

from bidledger.operators.curation import curate
from bidledger.reports import queries, spending
from bidledger.sources.tables import tender_rows
from tests.support import assert_same_rows, final_plan, make_df, collect_rows, year

COLUMNS = (
    "tender_id",
    "tender_year",
    "tender_country",
    "buyer_mainactivities",
    "tender_proceduretype",
    "bidder_name",
    "tender_finalprice_eur",
)
TENDERS = [
    ("t1", year(2019), "LV", "HEALTH", "OPEN", "Alfa", 100),
    ("t1", year(2019), "LV", "HEALTH", "OPEN", "Beta", 100),
    ("t2", year(2020), "LV", "HEALTH,EDUCATION", None, "Alfa", 50),
    ("t3", year(2020), "ES", None, "OPEN", None, 400),
    ("t4", None, "ES", "DEFENCE", "RESTRICTED", "Gamma", 120),
    ("t5", year(2020), None, "DEFENCE", "RESTRICTED", "Beta", 10),
    ("t6", year(2018), "ES", "WATER", "DIRECT", "Delta", None),
]


@pytest.fixture(scope="module")
def curated(spark):
    return curate(make_df(spark, [dict(zip(COLUMNS, tender)) for tender in TENDERS]))


def test_largest_suppliers_excludes_null_names_and_ranks_null_totals_last(curated):
    expected = [("Alfa", 150), ("Gamma", 120), ("Beta", 110), ("Delta", None)]
    assert collect_rows(spending.largest_suppliers(curated)) == expected


def test_largest_sectors_sums_every_row_without_splitting_lists(curated):
    expected = [
        ("HEALTH", 200),
        ("DEFENCE", 130),
        ("HEALTH,EDUCATION", 50),
        ("WATER", None),
    ]
    assert collect_rows(spending.largest_sectors(curated)) == expected


def test_procedures_includes_null_type(curated):
    expected = [("OPEN", 600), ("RESTRICTED", 130), (None, 50), ("DIRECT", None)]
    assert collect_rows(spending.procedures(curated)) == expected


def test_values_by_country_excludes_null_year_or_country(curated):
    expected = [
        (2018, "ES", None),
        (2019, "LV", 200.0),
        (2020, "ES", 400.0),
        (2020, "LV", 50.0),
    ]
    assert_same_rows(spending.values_by_country(curated), expected)


def test_largest_tender_has_no_filter(curated):
    assert collect_rows(spending.largest_tender(curated)) == [
        (None, 2020, None, None, None, 400)
    ]


def test_bidders_with_null_name_or_year_count_toward_top_n_but_produce_no_rows(curated):
    expected = [(2019, "Alfa", 100.0), (2020, "Alfa", 50.0)]
    assert_same_rows(spending.largest_bidders_revenues(curated, n=3), expected)


def test_country_year_ranking_is_ordered_and_includes_null_keys(curated):
    assert collect_rows(spending.country_year_ranking(curated)) == [
        ("ES", 2020, 400),
        ("LV", 2019, 200),
        ("ES", None, 120),
        ("LV", 2020, 50),
        (None, 2020, 10),
        ("ES", 2018, None),
    ]


def test_top_bidder_years_breaks_ties_by_name(curated):
    expected = [(None, 2020, 400), ("Gamma", None, 120), ("Alfa", 2019, 100)]
    assert collect_rows(spending.top_bidder_years(curated, n=3)) == expected


def test_top_named_bidder_years_returns_revenue_as_first_column(curated):
    expected = [(100, "Alfa", 2019), (100, "Beta", 2019), (50, "Alfa", 2020)]
    assert collect_rows(spending.top_named_bidder_years(curated, n=3)) == expected


@pytest.mark.parametrize("name", spending.REPORTS)
def test_report_does_not_depend_on_partitioning(spark, odd_dir, name):
    curated = curate(tender_rows(spark, odd_dir))
    build = spending.REPORTS[name].build
    assert_same_rows(build(curated.repartition(7)), build(curated))


@pytest.mark.parametrize("name", spending.REPORTS)
def test_report_avoids_python_udfs_and_prunes_columns(spark, sample_dir, name):
    plan = final_plan(getattr(queries, name)(spark, sample_dir))
    assert (
        "Python" not in plan
        and "tender_title" not in plan
        and "SortMergeJoin" not in plan
    )


def test_largest_suppliers_pushes_down_filter_and_avoids_global_sort(spark, sample_dir):
    plan = final_plan(queries.largest_suppliers(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(bidder_name)]" in plan
    assert "ReadSchema: struct<tender_finalprice_eur:double,bidder_name:string>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
