"""DuckDB SQL reference implementations of the readers, used to independently verify the Spark code."""

from bidledger.functions.duckdb_sql import PRICE
from bidledger.operators.duckdb_sql import CURATED_CTE
from bidledger.schema import AMOUNT, INT, RAW_COLUMNS, RAW_NAMES, TEXT, TIMESTAMP

_PARSERS = {
    TEXT: "nullif(FIELD, '')",
    INT: "CASE WHEN FIELD SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(FIELD AS INT) END",
    AMOUNT: r"""
        CASE WHEN FIELD SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'
             THEN TRY_CAST(FIELD AS DOUBLE) END""",
    TIMESTAMP: r"""
        CASE WHEN FIELD LIKE '0000%' THEN NULL
             WHEN FIELD SIMILAR TO '\d{4}' THEN TRY_CAST(FIELD || '-01-01' AS TIMESTAMP)
             WHEN FIELD SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?'
             THEN TRY_CAST(FIELD AS TIMESTAMP) END""",
}


def _typed_columns(index_template: str) -> str:
    return ", ".join(
        _PARSERS[column.type].replace(
            "FIELD", f"fields[{index_template.format(position, column.header.lower())}]"
        )
        + f" AS {column.name}"
        for position, column in enumerate(RAW_COLUMNS, start=1)
    )


_SPLIT_LINES = r"""
split_lines AS MATERIALIZED (
    SELECT file_path, line_no, [
        CASE WHEN field SIMILAR TO '"([^"]|"")*("[\x00-\x20]*)?'
             THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
             ELSE field END
        FOR field IN regexp_extract_all(';' || line_text, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)
    ] AS fields
    FROM csv_lines
    WHERE file_path SIMILAR TO 'country_data/([^/]+/)?[^/]+' AND line_no > 1
      AND regexp_matches(line_text, '[^\x00-\x20]')
)"""

RECORDS = (
    f"{_SPLIT_LINES}, records AS (SELECT *, {_typed_columns('{0}')} FROM split_lines)"
)

HEADERS = """
headers AS (
    SELECT file_path, string_split(lower(header), ';') AS names
    FROM (SELECT *, regexp_replace(line_text, '^' || chr(65279), '') AS header FROM csv_lines)
    WHERE line_no = 1 AND header <> ''
)"""

_FILLED_FIELDS = " + ".join(f"({name} IS NOT NULL)::INT" for name in RAW_NAMES)

CSV_SCAN = f"""
WITH {RECORDS}
SELECT file_path, tender_row_nr, tender_id, year(tender_year)::INT AS tender_year,
       tender_awarddecisiondate::DATE AS award_date, tender_finalprice_eur, tender_awardcriteria_count,
       buyer_name, lot_bidscount, bidder_name, {_FILLED_FIELDS} AS filled_fields
FROM records
"""

CSV_GLOB_SCAN = f"""
WITH {RECORDS}
SELECT regexp_replace(file_path, '/[^/]*$', '') AS folder, tender_country,
       count(DISTINCT file_path) AS files, count(*) AS records
FROM records GROUP BY ALL
"""

_BY_HEADER = _typed_columns("list_position(names, '{1}')")

CSV_READ_BY_HEADER = f"""
WITH {_SPLIT_LINES}, {HEADERS}
SELECT file_path, line_no, tender_id, year(tender_year)::INT AS tender_year, buyer_name, bidder_name,
       {PRICE}::DOUBLE AS final_price
FROM (SELECT file_path, line_no, {_BY_HEADER} FROM split_lines LEFT JOIN headers USING (file_path))
"""

COUNTRY_MANIFEST = """
SELECT iso2, lower(iso2) AS country, 'data-' || lower(iso2) || '-csv.zip' AS archive_name,
       count(archive_id) AS downloads, count(archive_id) > 0 AS available
FROM country_list
LEFT JOIN country_archives AS download
    ON download.archive_name = 'data-' || lower(iso2) || '-csv.zip' AND http_status < 400
GROUP BY iso2
"""

PARQUET_SCAN = f"""
WITH {CURATED_CTE}
SELECT tender_year, count(*) AS row_count, min(tender_date) AS first_award, max(tender_date) AS last_award,
       sum(final_price)::DOUBLE AS amount
FROM data GROUP BY ALL
"""

SQL_VIEW = f"""
WITH {CURATED_CTE}
SELECT tender_country, tender_year, sum(final_price)::DOUBLE AS amount,
       (sum(sum(final_price)) OVER (PARTITION BY tender_country))::DOUBLE AS country_amount
FROM data WHERE tender_country IS NOT NULL GROUP BY tender_country, tender_year
"""
