"""DuckDB common table expressions shared by the other ``_sql`` modules."""

from collections.abc import Iterable

from flagfall.sources.schemas import GREEN_COLUMNS, GREEN_MEASURES, YELLOW_TRIPS

YELLOW_MEASURES = [name for name in YELLOW_TRIPS.names if name in GREEN_MEASURES]
TRIP_COLUMNS = ", ".join(GREEN_COLUMNS)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


# DuckDB may optimise isnan away because it relies on Parquet statistics, which exclude NaN.
NAN_AS_NULL = "if(#::TEXT LIKE '%nan', NULL, #) AS #"
GREEN_CTE = f"green AS (SELECT * REPLACE ({expand_template(NAN_AS_NULL, GREEN_MEASURES)}) FROM green_trips)"
YELLOW_CTE = f"yellow AS (SELECT * REPLACE ({expand_template(NAN_AS_NULL, YELLOW_MEASURES)}) FROM yellow_trips)"

IN_MONTH = (
    "(lpep_pickup_datetime >= '2018-11-01' AND lpep_pickup_datetime < '2018-12-01')"
)
HAS_NEGATIVE = f"({expand_template('# < 0', GREEN_MEASURES, ' OR ')})"
HAS_VALID_TOTAL = """coalesce(abs(total_amount - (fare_amount + coalesce(extra, 0) + mta_tax + tip_amount + tolls_amount
    + coalesce(ehail_fee, 0) + improvement_surcharge + coalesce(congestion_surcharge, 0))) < 0.00001, false)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
IS_NUMBER = r"regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')"
_IS_TIMESTAMP = "coalesce(strftime(try_strptime(f, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f, false)"
_TYPES = {
    "lpep_pickup_datetime": "TIMESTAMP",
    "lpep_dropoff_datetime": "TIMESTAMP",
} | dict.fromkeys(GREEN_MEASURES, "DOUBLE")
_TYPED_COLUMNS = ", ".join(
    f"cells[{i}]::{_TYPES.get(name, 'TEXT')} AS {name}"
    for i, name in enumerate(GREEN_COLUMNS, 1)
)

# ``split_lines`` parses each line's fields, ``judged_lines`` adds any rejection reason, and ``readable`` casts valid rows.
CSV_LINE_CTES = f"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] END AS fields
    FROM green_csv_lines
), judged_lines AS MATERIALIZED (
    SELECT *, CASE
        WHEN len(cells) IS DISTINCT FROM 20 THEN 'shape'
        WHEN len([f FOR f IN cells[2:3] IF f IS NOT NULL AND NOT {_IS_TIMESTAMP}]) > 0 THEN 'time'
        WHEN len([f FOR f IN cells[8:17] || cells[20:20] IF NOT {IS_NUMBER}]) > 0 THEN 'number'
    END AS reason
    FROM (SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'NaN') THEN f END FOR f IN fields] AS cells FROM split_lines)
    WHERE line_no <> 1
), readable AS MATERIALIZED (
    SELECT line_id, nullif(regexp_extract(file_name, '[0-9]{{4}}-(0[1-9]|1[0-2])'), '') AS file_month, {_TYPED_COLUMNS}
    FROM judged_lines WHERE reason IS NULL
)"""
