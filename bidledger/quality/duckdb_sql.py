"""DuckDB SQL equivalents of the data quality checks, as an independent check of the Spark code."""

from bidledger.functions.duckdb_sql import MARKET, PRICE
from bidledger.quality.fields import SNAPSHOT_FIELDS
from bidledger.schema import AMOUNT, HEADER_LINE, RAW_COLUMNS, TEXT
from bidledger.sources.duckdb_sql import HEADERS, RECORDS

CSV_HEADER_CHECK = f"""
WITH {HEADERS}, files AS (
    SELECT file_path, count(*) FILTER (line_no > 1 AND trim(line_text, ' ') <> '') AS data_lines
    FROM csv_lines GROUP BY ALL
), compared AS (
    SELECT file_path, data_lines, coalesce(names, []) AS found,
           string_split(lower('{HEADER_LINE}'), ';') AS expected
    FROM files LEFT JOIN headers USING (file_path)
)
SELECT file_path, len(found)::INT AS header_fields,
       list_min([i FOR i IN range(1, 140) IF found[i] IS DISTINCT FROM expected[i]])::INT AS first_difference,
       found = expected AS conforms,
       len([n FOR n IN expected IF NOT list_contains(found, n)])::INT AS missing_columns,
       len([n FOR n IN found IF NOT list_contains(expected, n)])::INT AS unknown_columns,
       data_lines
FROM compared
"""

_FAILING_COLUMNS = ", ".join(
    f"if({column.name} IS NULL AND fields[{position}] <> '', '{column.name}', NULL)"
    for position, column in enumerate(RAW_COLUMNS, start=1)
    if column.type != TEXT
)

CSV_QUARANTINE_BAD_RECORDS = f"""
WITH {RECORDS}, diagnosed AS (
    SELECT file_path, line_no, len(fields)::INT AS field_count,
           if(len(fields) = 138, coalesce({_FAILING_COLUMNS}), NULL) AS bad_column
    FROM records
)
SELECT file_path, line_no,
       CASE sign(field_count - 138) WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields'
            ELSE 'bad_value' END AS reason,
       field_count, bad_column
FROM diagnosed WHERE field_count <> 138 OR bad_column IS NOT NULL
"""

DUPLICATE_EXPORT_FILES = """
WITH files AS (
    SELECT file_path, list((line_no, line_text) ORDER BY line_no) AS content FROM csv_lines
    WHERE file_path SIMILAR TO 'country_data/([^/]+/)?[^/]+' AND line_no > 1
      AND regexp_matches(line_text, '[^\\x00-\\x20]')
    GROUP BY file_path
)
SELECT file_path,
       first(file_path) OVER (PARTITION BY content ORDER BY length(file_path), file_path) AS original,
       len(content) AS records
FROM files QUALIFY file_path <> original
"""

EXPORT_COVERAGE_GAPS = """
WITH counts AS (
    SELECT tender_country, tender_year, count(*) AS found
    FROM (
        SELECT max(tender_country) AS tender_country, year(max(tender_year)) AS tender_year
        FROM tender_rows WHERE tender_id IS NOT NULL GROUP BY tender_id
    )
    WHERE tender_country IS NOT NULL AND tender_year IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT tender_country, unnest(generate_series(min(tender_year), max(tender_year))) AS tender_year,
           median(found) AS usual_tenders
    FROM counts GROUP BY tender_country
)
SELECT tender_country, tender_year::INT AS tender_year, coalesce(found, 0) AS tenders, usual_tenders
FROM expected LEFT JOIN counts USING (tender_country, tender_year)
WHERE tenders < usual_tenders / 2
"""

_BLANK = {TEXT: "trim({}, ' ') = ''", AMOUNT: "isnan({})"}
_CELLS = ", ".join(
    f"struct_pack(column_name := '{column.name}', is_null := {column.name} IS NULL, "
    f"is_blank := {_BLANK.get(column.type, 'false').format(column.name)})"
    for column in RAW_COLUMNS
)

COLUMN_COMPLETENESS = f"""
SELECT *, (total_rows - null_rows - blank_rows) / total_rows AS filled_share
FROM (
    SELECT tender_country, column_name, count(*) AS total_rows, count(*) FILTER (is_null) AS null_rows,
           count(*) FILTER (is_blank) AS blank_rows
    FROM (SELECT tender_country, unnest([{_CELLS}], recursive := true) FROM tender_rows)
    GROUP BY ALL
)
"""

TENDER_FIELD_CONFLICTS = " UNION ALL ".join(f"""
    SELECT tender_id, '{name}' AS column_name,
           count(DISTINCT {name}) + (count({name}) < count(*))::INT AS distinct_values, count(*) AS row_count
    FROM tender_rows WHERE tender_id IS NOT NULL GROUP BY tender_id HAVING distinct_values > 1
    """ for name in SNAPSHOT_FIELDS)

TENDER_DATE_CHECKS = """
WITH verdicts AS (
    SELECT tender_id,
           tender_biddeadline::DATE < tender_publications_firstcallfortenderdate::DATE
               AS deadline_before_call,
           tender_awarddecisiondate::DATE < tender_biddeadline::DATE AS award_before_deadline,
           tender_contractsignaturedate::DATE < tender_awarddecisiondate::DATE AS signed_before_award,
           tender_estimatedcompletiondate::DATE < tender_estimatedstartdate::DATE AS completion_before_start,
           abs(year(tender_awarddecisiondate) - year(tender_year)) > 5 AS award_year_far
    FROM tender_rows WHERE tender_id IS NOT NULL
)
SELECT tender_id, rule_name, count(*) AS bad_rows
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE tender_id) INTO NAME rule_name VALUE broken)
WHERE broken GROUP BY ALL
"""

EUR_CONVERSION_CHECK = """
WITH conversions AS (
    SELECT DISTINCT tender_id, year(tender_year)::INT AS tender_year, tender_finalprice_currency AS currency,
           tender_finalprice AS national_price, tender_finalprice_eur AS eur_price
    FROM tender_rows
    WHERE tender_id IS NOT NULL AND tender_year IS NOT NULL AND tender_finalprice_currency IS NOT NULL
      AND tender_finalprice >= 0.01 AND tender_finalprice < 1e16
      AND tender_finalprice_eur >= 0.01 AND tender_finalprice_eur < 1e16
      AND NOT isnan(tender_finalprice + tender_finalprice_eur)
)
SELECT *, national_price / eur_price AS implied_rate,
       median(national_price / eur_price) OVER (PARTITION BY currency, tender_year) AS usual_rate
FROM conversions
QUALIFY implied_rate > 1.5 * usual_rate OR implied_rate < usual_rate / 1.5
"""

PRICE_OUTLIERS = f"""
WITH tenders AS (
    SELECT tender_id, max(tender_maincpv) AS tender_maincpv, max({PRICE})::DOUBLE AS final_price
    FROM tender_rows WHERE tender_id IS NOT NULL GROUP BY ALL
), priced AS (
    SELECT tender_id, {MARKET} AS market, final_price FROM tenders WHERE final_price > 0
), quartiles AS (
    SELECT market, list_sort(list(final_price))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(final_price))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM priced GROUP BY market
)
SELECT *, CASE WHEN final_price > upper_quartile * pow(upper_quartile / lower_quartile, 1.5) THEN 'high'
               WHEN final_price < lower_quartile / pow(upper_quartile / lower_quartile, 1.5) THEN 'low'
          END AS side
FROM priced JOIN quartiles USING (market)
WHERE side IS NOT NULL
"""

DROP_REPEATED_ROWS = """
SELECT tender_id, buyer_row_nr, lot_row_nr, bid_row_nr, bidder_row_nr, bidder_name, copies
FROM (SELECT *, count(*) AS copies FROM tender_rows GROUP BY ALL)
"""

SPLIT_TENDER_HIERARCHY = """
SELECT tender_id, count(DISTINCT buyer_row_nr) AS buyers, count(DISTINCT lot_row_nr) AS lots,
       count(DISTINCT (lot_row_nr, bid_row_nr)) FILTER ((lot_row_nr || bid_row_nr) IS NOT NULL) AS bids,
       count(DISTINCT (lot_row_nr, bid_row_nr, bidder_row_nr))
           FILTER ((lot_row_nr || bid_row_nr || bidder_row_nr) IS NOT NULL) AS bidders,
       count(*) AS source_rows
FROM tender_rows WHERE tender_id IS NOT NULL GROUP BY tender_id
"""
