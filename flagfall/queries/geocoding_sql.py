"""The results of :mod:`flagfall.queries.geocoding` in DuckDB's SQL."""

from flagfall.queries.inputs_sql import GREEN_CTE, NAN_AS_NULL, expand_template

# ``places`` is the updated cache; ``located`` maps raw trip IDs to their coordinates.
LOCATION_CTES = f"""
cached AS (
    SELECT location, {expand_template(NAN_AS_NULL, ["latitude", "longitude"])}
    FROM location_cache WHERE location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY entry_id) = 1
), first_replies AS MATERIALIZED (
    SELECT address, http_status, try(json_extract(body, '$.results[0].geometry.location')) AS point
    FROM geocoder_replies QUALIFY row_number() OVER (PARTITION BY address ORDER BY reply_id) = 1
), answers AS (
    SELECT address AS location, try_cast(point ->> 'lat' AS DOUBLE) AS lat, try_cast(point ->> 'lng' AS DOUBLE) AS lng
    FROM first_replies
    WHERE http_status BETWEEN 200 AND 298
        AND json_type(point, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(point, '$.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), places AS MATERIALIZED (
    SELECT *, false AS is_new FROM cached
    UNION ALL
    SELECT location, if(location ILIKE '%unknown%', 360, coalesce(lat, 0)),
        if(location ILIKE '%unknown%', 360, coalesce(lng, 0)), true
    FROM (SELECT pu_location AS location FROM green_trips UNION SELECT do_location FROM green_trips)
    ANTI JOIN cached USING (location) LEFT JOIN answers USING (location)
    WHERE location IS NOT NULL
), located AS (
    SELECT row_id, a.latitude AS pu_latitude, a.longitude AS pu_longitude,
        b.latitude AS do_latitude, b.longitude AS do_longitude
    FROM green_trips LEFT JOIN places a ON a.location = pu_location LEFT JOIN places b ON b.location = do_location
)"""

ADD_COORDINATES = f"WITH {LOCATION_CTES} FROM located"
LOCATION_CACHE_UPSERT = f"WITH {LOCATION_CTES} FROM places"

RETRY_FAILED_LOOKUPS = f"""
WITH {LOCATION_CTES}, attempts AS MATERIALIZED (
    SELECT address, reply_id, try(json_extract(body, '$.results[0].geometry.location')) AS point
    FROM geocoder_replies WHERE http_status BETWEEN 200 AND 298
), successes AS (
    SELECT address AS location, try_cast(point ->> 'lat' AS DOUBLE) AS lat, try_cast(point ->> 'lng' AS DOUBLE) AS lng
    FROM attempts
    WHERE json_type(point, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(point, '$.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND (lat <> 0 OR lng <> 0)
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY reply_id) = 1
), judged AS (
    SELECT *, CASE WHEN (latitude = 0 AND longitude = 0) IS NOT TRUE THEN 'kept'
        WHEN location ILIKE '%unknown%' THEN 'unknown' WHEN lat IS NULL THEN 'failed' ELSE 'recovered' END AS outcome
    FROM places LEFT JOIN successes USING (location)
)
SELECT location, CASE outcome WHEN 'unknown' THEN 360 WHEN 'recovered' THEN lat ELSE latitude END AS latitude,
    CASE outcome WHEN 'unknown' THEN 360 WHEN 'recovered' THEN lng ELSE longitude END AS longitude, outcome
FROM judged
"""

_OUTCOME = """CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
    WHEN latitude = 360 AND longitude = 360 THEN 'unknown'
    WHEN latitude = 0 AND longitude = 0 THEN 'failed' ELSE 'located' END"""

GEOCODE_COVERAGE = f"""
WITH {LOCATION_CTES}
SELECT split_part(location, ',', 1) AS city, {_OUTCOME} AS outcome,
    count(DISTINCT location) AS locations, count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (NOT is_pickup) AS dropoffs
FROM (
    SELECT pu_location AS location, true AS is_pickup FROM green_trips
    UNION ALL SELECT do_location, false FROM green_trips
) JOIN places USING (location)
GROUP BY ALL
"""

ROUTE_DETOURS = f"""
WITH {GREEN_CTE}, {LOCATION_CTES}
SELECT pu_location, do_location, count(*) AS trips, avg(trip_distance) AS mean_distance,
    any_value(2 * 3958.8 * asin(least(1, sqrt(
        sin(radians(do_latitude - pu_latitude) / 2) ** 2
        + cos(radians(pu_latitude)) * cos(radians(do_latitude)) * sin(radians(do_longitude - pu_longitude) / 2) ** 2
    )))) AS straight_miles,
    mean_distance / nullif(straight_miles, 0) AS detour
FROM green JOIN located USING (row_id)
WHERE trip_distance > 0 AND pu_location <> do_location
    AND abs(pu_latitude) <= 90 AND abs(pu_longitude) <= 180 AND (pu_latitude <> 0 OR pu_longitude <> 0)
    AND abs(do_latitude) <= 90 AND abs(do_longitude) <= 180 AND (do_latitude <> 0 OR do_longitude <> 0)
GROUP BY pu_location, do_location
"""

UNRESOLVED_LOCATIONS = rf"""
WITH {LOCATION_CTES}, used AS (
    SELECT location, {_OUTCOME} AS outcome, count(*) AS trip_ends,
        regexp_replace(lower(location), '[\s\pZ]', '', 'g') AS spelling
    FROM (SELECT unnest([pu_location, do_location]) AS location FROM green_trips) JOIN places USING (location)
    GROUP BY ALL
)
SELECT location, outcome, trip_ends, (
    SELECT location FROM used WHERE spelling = u.spelling AND outcome = 'located'
    ORDER BY trip_ends DESC, location LIMIT 1
) AS suggestion
FROM used u WHERE outcome IN ('failed', 'missing')
"""
