"""DuckDB reference queries for the jobs in `txnrisk.plans.ingest`."""

from txnrisk.plans.inputs_sql import decode_account_sql

_NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
_AMOUNT_PATTERN = "-?[0-9]{1,16}([.][0-9]{1,2})?"
_WITHOUT_CR = r"regexp_replace(line_text, '\r$', '')"


def validate_lines(table: str) -> str:
    """Build a subquery of data lines with their `text`, fields `f` and, if invalid, `reason`."""
    unwrapped = rf"""regexp_replace({_WITHOUT_CR}, '(?s)^"(.*)"$', '\1')"""
    return f"""(
    SELECT *, string_split(text, ',') AS f,
        CASE WHEN len(f) <> 11 THEN 'field_count'
            WHEN contains(text, '"') THEN 'quote'
            WHEN list_contains(f, '') THEN 'empty_field'
            WHEN NOT (regexp_full_match(f[2], '[0-9]{{1,9}}')
                AND regexp_full_match(f[4], '[0-9]{{1,9}}')) THEN 'bank'
            WHEN NOT (regexp_full_match(f[6], '{_AMOUNT_PATTERN}')
                AND regexp_full_match(f[8], '{_AMOUNT_PATTERN}')) THEN 'amount'
            WHEN f[11] NOT IN ('0', '1') THEN 'label' END AS reason
    FROM (SELECT *, {unwrapped if table == "wrapped_lines" else _WITHOUT_CR} AS text FROM {table})
    WHERE text <> '' AND NOT starts_with(text, 'Timestamp,'))"""


def _valid_records(table: str) -> str:
    return f"""
    SELECT f[1] AS ts_text, f[2]::INT AS from_bank, f[3] AS from_account,
        f[4]::INT AS to_bank, f[5] AS to_account,
        f[6]::DECIMAL(18, 2) AS amount_received, f[7] AS receiving_currency,
        f[8]::DECIMAL(18, 2) AS amount_paid, f[9] AS payment_currency,
        f[10] AS payment_format, f[11]::INT AS is_laundering
    FROM {validate_lines(table)} WHERE reason IS NULL"""


def _parse_int(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,9}}') THEN {field}::INT END"


def _parse_double(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{_NUMBER_PATTERN}') THEN {field}::DOUBLE END"


LOAD_PAYMENT_FILES = f"""
SELECT nullif(f[1], '') AS ts_text,
    {_parse_int("f[2]")} AS from_bank, {decode_account_sql("f[3]")} AS from_account,
    {_parse_int("f[4]")} AS to_bank, {decode_account_sql("f[5]")} AS to_account,
    {_parse_double("f[6]")} AS amount_received, nullif(f[7], '') AS receiving_currency,
    {_parse_double("f[8]")} AS amount_paid, nullif(f[9], '') AS payment_currency,
    nullif(f[10], '') AS payment_format, {_parse_int("f[11]")} AS is_laundering
FROM {validate_lines("csv_lines")} WHERE len(f) = 11"""

TYPED_CSV_LOAD = _valid_records("csv_lines")

WRAPPED_CSV_LOAD = _valid_records("wrapped_lines")

INCREMENTAL_FILE_LOAD = f"""
SELECT file_name,
    count(text) FILTER (reason IS NULL) AS loaded,
    count(text) FILTER (reason IS NULL AND f[11] = '1') AS positives,
    count(reason) AS rejected
FROM (SELECT DISTINCT file_name FROM wrapped_lines)
LEFT JOIN {validate_lines("wrapped_lines")} USING (file_name)
GROUP BY file_name"""

REJECTED_LINE_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, file_name, line_no, reason, line_text
    FROM {validate_lines(table)} WHERE reason IS NOT NULL"""
    for table in ("csv_lines", "wrapped_lines")
)

CSV_SCHEMA_INFERENCE = f"""
WITH lines AS (
    SELECT file_name, line_no, {_WITHOUT_CR} AS text, string_split(text, ',') AS f
    FROM csv_lines WHERE text <> ''),
headers AS (
    SELECT file_name, text AS header, f AS names FROM lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1),
fields AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, lower(name)) > 1 AS repeated
    FROM (SELECT *, unnest(names) AS name, unnest(range(len(names)))::INT AS field_no
        FROM headers)),
cells AS (
    SELECT h.file_name, field_no, name, repeated, f[field_no + 1] AS value
    FROM fields h
    LEFT JOIN lines l ON l.file_name = h.file_name AND text <> header AND len(f) = len(names))
SELECT file_name, field_no, CASE WHEN repeated THEN name || field_no ELSE name END AS column_name,
    CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INT) IS NOT NULL)
            FILTER (value <> '') THEN 'int'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+')
            AND TRY_CAST(value AS BIGINT) IS NOT NULL) FILTER (value <> '') THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '{_NUMBER_PATTERN}')) FILTER (value <> '') THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (value = '') AS empty_values
FROM cells GROUP BY file_name, field_no, name, repeated"""
