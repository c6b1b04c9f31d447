"""Column expressions for parsing the export's CSV dialect: blank lines, quoting and typed fields.

Fields are semicolon-delimited. A field starting with a double quote is quoted up to its closing quote, and
embedded quotes are escaped by doubling. Whitespace after the closing quote is dropped; any other trailing
text leaves the field verbatim, quotes included. Quotes in any other position are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidledger.schema import AMOUNT, INT, TEXT, TIMESTAMP

# These patterns consume quote-free text in one step, so long fields cannot overflow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# Matches the segment after a semicolon: a quoted field, a run of quote-free fields, or a field with a literal quote.
_SEGMENT_PATTERN = rf';("{_QUOTED_TEXT}"?+[^;]*+|[^"]*(?=;|\z)|[^;]*+)'
# Matches if an opening quote remains after consuming plain text, closed quoted fields and literal quotes.
_HAS_OPEN_QUOTE = rf'^(?:[^"]++|(?<![^;])"{_QUOTED_TEXT}"|(?<=[^;])")*+"'

# Validate before casting: Spark also accepts padded numbers, '1d', 'Infinity' and five-digit years, so
# values from a record with misaligned columns could otherwise pass as valid.
_FIELD_PATTERNS = {
    INT: r"[+-]?[0-9]++",
    AMOUNT: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN",
    TIMESTAMP: r"(?!0000)\d{4}(?:-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?)?)?",
}


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and control characters."""
    return ~line.rlike(r"[^\x00-\x20]")


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted strings, preserving empty fields."""
    segments = F.regexp_extract_all(
        F.concat(F.lit(";"), record), F.lit(_SEGMENT_PATTERN), 1
    )
    fields = F.flatten(F.transform(segments, _split_segment))
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ";"))


def _split_segment(stretch: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(stretch, f'^"({_QUOTED_TEXT})', 1), F.lit('""'), F.lit('"')
    )
    field = F.when(
        stretch.rlike(rf'^"{_QUOTED_TEXT}"?+[\x00-\x20]*+\z'), unquoted
    ).otherwise(stretch)
    return F.when(stretch.startswith('"'), F.array(field)).otherwise(
        F.split(stretch, ";")
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    text = F.concat(F.lit('"'), line) if starts_inside else line
    return F.when(line.contains('"'), text.rlike(_HAS_OPEN_QUOTE)).otherwise(
        starts_inside
    )


def parse_header(header: Column) -> Column:
    """Split a header into untrimmed column names, stripping the BOM and lowercasing ASCII letters."""
    text = F.regexp_replace(header, "^\ufeff", "")
    lowercased = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(text != "", F.split(lowercased, ";")).otherwise(
        F.array().cast("array<string>")
    )


def parse_field_sql(expr: str, column_type: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``column_type``, or null if empty or invalid.

    Returning SQL text lets all 138 field expressions reach Spark in one call instead of a thousand.
    """
    if column_type == TEXT:
        return f"CASE WHEN {expr} <> '' THEN {expr} END"
    pattern = rf"^(?:{_FIELD_PATTERNS[column_type]})\z"
    return f"CASE WHEN {expr} <> '' AND {expr} RLIKE r'{pattern}' THEN try_cast({expr} AS {column_type}) END"
