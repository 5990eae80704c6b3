"""The results of :mod:`flagfall.queries.green_analyses` in DuckDB's SQL, all from the fully cleaned trips."""

from flagfall.queries.cleaning_sql import CLEANED_CTES
from flagfall.queries.encoding_sql import RANGES
from flagfall.queries.jobs_sql import GREEN_AUDIT_LOOKUP, GREEN_BATCH_JOB

LONGEST_TRIPS = f"""
SELECT row_number() OVER (ORDER BY trip_distance DESC NULLS LAST, row_id)::INT AS position, *
FROM ({GREEN_BATCH_JOB}) QUALIFY position <= 20
"""

FARE_BY_PAYMENT_LABEL = f"""
WITH {CLEANED_CTES}
SELECT CASE replace(lower(payment_type), '_', ' ') WHEN 'cash' THEN 'Cash' WHEN 'credit card' THEN 'Credit Card'
        WHEN 'no charge' THEN 'No Charge' WHEN 'dispute' THEN 'Dispute' ELSE 'Unknown' END AS payment_type,
    avg(fare_amount) AS average_fare_amount
FROM cleaned GROUP BY 1
"""

CITY_TIP_EXTREMES = f"""
WITH {CLEANED_CTES}, cities AS (
    SELECT split_part(pu_location, ',', 1) AS city, avg(tip_amount) AS average_tip
    FROM cleaned WHERE pu_location IS NOT NULL AND tip_amount IS NOT NULL GROUP BY ALL
)
(SELECT 'most' AS extreme, * FROM cities ORDER BY average_tip DESC, city LIMIT 1)
UNION ALL
(SELECT 'least', * FROM cities ORDER BY average_tip, city LIMIT 1)
"""

BUSIEST_WEEKEND_DESTINATION = f"""
WITH {CLEANED_CTES}
SELECT do_location, count(*) AS trip_count FROM cleaned
WHERE isodow(lpep_pickup_datetime) > 5 AND do_location IS NOT NULL
GROUP BY ALL ORDER BY trip_count DESC, do_location LIMIT 1
"""

LONGEST_TRIP_TYPE = f"""
WITH {CLEANED_CTES}
SELECT CASE lower(trip_type) WHEN 'dispatch' THEN 'Dispatch' WHEN 'street-hail' THEN 'Street Hail'
        ELSE 'Unknown' END AS trip_type,
    avg(trip_distance) AS average_trip_distance
FROM cleaned WHERE trip_distance IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""

LATE_AFTERNOON_FARE = f"""
WITH {CLEANED_CTES}
SELECT avg(fare_amount) AS average_fare_amount FROM cleaned
WHERE lpep_pickup_datetime::TIME >= '16:00:00' AND lpep_pickup_datetime::TIME < '18:01:00'
"""

GREEN_WAREHOUSE_REPORT = f"""
SELECT 'tables' AS section, 1 AS position, 'trips' AS label, count(*)::DOUBLE AS value FROM (WITH {CLEANED_CTES} FROM step_0)
UNION ALL SELECT 'tables', 2, 'lookup', count(*) FROM ({GREEN_AUDIT_LOOKUP})
UNION ALL SELECT 'longest_trips', position, row_id::TEXT, trip_distance FROM ({LONGEST_TRIPS})
UNION ALL SELECT 'fare_by_payment_label', row_number() OVER (ORDER BY payment_type)::INT, *
    FROM ({FARE_BY_PAYMENT_LABEL})
UNION ALL SELECT 'city_tip_extremes', if(extreme = 'most', 1, 2), city, average_tip FROM ({CITY_TIP_EXTREMES})
UNION ALL SELECT 'busiest_weekend_destination', 1, * FROM ({BUSIEST_WEEKEND_DESTINATION})
UNION ALL SELECT 'longest_trip_type', 1, * FROM ({LONGEST_TRIP_TYPE})
UNION ALL SELECT 'late_afternoon_fare', 1, NULL, * FROM ({LATE_AFTERNOON_FARE})
"""

DISTANCE_TOTAL_GRID = f"""
WITH {CLEANED_CTES}, grid AS (
    SELECT (cell // 5)::INT AS trip_distance_range, (cell % 5)::INT AS total_amount_range FROM range(25) cells(cell)
)
SELECT trip_distance_range, total_amount_range,
    ['Short', 'Medium', 'Long', 'Very Long', 'Extremely Long'][trip_distance_range + 1] AS distance_label,
    ['Very Low', 'Low', 'Medium', 'High', 'Very High'][total_amount_range + 1] AS total_label,
    count(row_id) AS trips,
    count(row_id) / nullif(sum(count(row_id)) OVER (PARTITION BY trip_distance_range), 0) AS share
FROM grid LEFT JOIN ({RANGES.format(rows="cleaned")}) USING (trip_distance_range, total_amount_range)
GROUP BY trip_distance_range, total_amount_range
"""

BUSIEST_ROUTES = f"""
WITH {CLEANED_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, pu_location, do_location)::INT AS position,
    pu_location, do_location, pu_location || ' to ' || do_location AS route, count(*) AS trip_count
FROM cleaned WHERE route IS NOT NULL GROUP BY pu_location, do_location QUALIFY position <= 10
"""

AVERAGES_BY_PASSENGER_COUNT = f"""
WITH {CLEANED_CTES}
SELECT passenger_count, avg(tip_amount) AS average_tip, avg(total_amount) AS average_fare
FROM cleaned WHERE passenger_count IS NOT NULL GROUP BY ALL
"""

TRIPS_BY_WEEKDAY = f"""
WITH {CLEANED_CTES} SELECT dayname(lpep_pickup_datetime) AS day_of_week, count(*) AS trip_count FROM cleaned GROUP BY ALL
"""

DISTANCE_BY_DAY_TYPE = f"""
WITH {CLEANED_CTES}
SELECT if(isodow(lpep_pickup_datetime) > 5, 'Weekend', 'Weekday') AS day_type, avg(trip_distance) AS average_distance
FROM cleaned GROUP BY ALL
"""
