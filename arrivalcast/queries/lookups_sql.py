"""DuckDB SQL for lookup joins and join key audits."""

from arrivalcast.queries.common_sql import (
    IS_COMPLETED,
    FLIGHT_KEY,
    PLANE_AGE,
    USABLE_AIRPORTS,
    USABLE_PLANES,
    union_over_columns,
    lower_median_sql,
)

PLANES_BY_EXACT_KEY = f"""
SELECT {FLIGHT_KEY}, TailNum, plane_year AS PlaneYear, manufacturer AS PlaneManufacturer
FROM flights LEFT JOIN {USABLE_PLANES} ON TailNum = plane_key"""

PLANES_BY_NORMALIZED_KEY = f"""
SELECT {FLIGHT_KEY}, upper(trim(f.TailNum, ' ')) AS TailNum, plane_key IS NOT NULL AS matched,
       lower(trim(manufacturer, ' ')) AS PlaneManufacturer, {PLANE_AGE} AS PlaneAge
FROM flights f LEFT JOIN {USABLE_PLANES} ON upper(trim(f.TailNum, ' ')) = upper(trim(plane_key, ' '))"""

ORIGIN_AND_DEST_AIRPORTS = f"""
SELECT {FLIGHT_KEY}, Origin, o.city AS Origin_City, o.state AS Origin_State, o.lat AS Origin_Lat, o.long AS Origin_Long,
       Dest, d.city AS Dest_City, d.state AS Dest_State, d.lat AS Dest_Lat, d.long AS Dest_Long
FROM flights LEFT JOIN {USABLE_AIRPORTS} o ON Origin = o.iata LEFT JOIN {USABLE_AIRPORTS} d ON Dest = d.iata"""

_MISSING_LOOKUP_COUNTS = """SELECT '@' AS lookup, count(*) AS total_rows, count(*) FILTER (no_@) AS missing_rows,
              avg(no_@::INT) AS missing_share FROM joined"""
LOOKUP_COVERAGE = f"""
WITH joined AS (
    SELECT plane_key IS NULL AS no_plane, o.iata IS NULL AS no_origin, d.iata IS NULL AS no_dest,
           no_plane OR no_origin OR no_dest AS no_any
    FROM flights LEFT JOIN {USABLE_PLANES} ON TailNum = plane_key
    LEFT JOIN {USABLE_AIRPORTS} o ON Origin = o.iata LEFT JOIN {USABLE_AIRPORTS} d ON Dest = d.iata
    WHERE {IS_COMPLETED})
{union_over_columns(["plane", "origin", "dest", "any"], _MISSING_LOOKUP_COUNTS)}"""

LOSSES_BY_CARRIER = f"""
SELECT UniqueCarrier, count(*) AS flight_count, count(*) FILTER (NOT kept) AS lost_count,
       avg((NOT kept)::INT) AS lost_share, avg(ArrDelay) FILTER (kept) AS kept_mean_delay,
       avg(ArrDelay) FILTER (NOT kept) AS lost_mean_delay
FROM (SELECT *, (TailNum IN (SELECT plane_key FROM {USABLE_PLANES})
                 AND Origin IN (SELECT iata FROM {USABLE_AIRPORTS})
                 AND Dest IN (SELECT iata FROM {USABLE_AIRPORTS})) IS TRUE AS kept
      FROM flights WHERE {IS_COMPLETED})
GROUP BY UniqueCarrier"""

UNMATCHED_KEYS = " UNION ALL ".join(
    f"""
SELECT '{lookup}' AS lookup, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key'
            WHEN key_value IN (SELECT {lookup_key} FROM {table}) THEN 'incomplete'
            WHEN upper(trim(key_value, ' ')) IN (
                SELECT upper(trim({lookup_key}, ' ')) FROM {table} WHERE {required_expr} IS NOT NULL)
            THEN 'spelling' ELSE 'absent' END AS reason, flight_count
FROM (SELECT {flight_column} AS key_value, count(*) AS flight_count FROM flights WHERE {IS_COMPLETED} GROUP BY 1)
WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {lookup_key} = key_value AND {required_expr} IS NOT NULL)"""
    for lookup, flight_column, table, lookup_key, required_expr in [
        ("plane", "TailNum", "planes", "tailnum", "year || manufacturer"),
        ("origin", "Origin", "airports", "iata", "city || state"),
        ("dest", "Dest", "airports", "iata", "city || state"),
        ("carrier", "UniqueCarrier", "carriers", "Code", "Description"),
    ]
)

_PLANE_ATTRIBUTES = (
    "type, manufacturer, issue_date, model, status, aircraft_type, engine_type, year"
)
DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, key_value, lookup_rows, variants,
       (SELECT count(*) FROM (SELECT unnest([{flight_columns}]) AS used FROM flights)
        WHERE upper(trim(used, ' ')) = key_value) AS flight_uses
FROM (SELECT upper(trim({lookup_key}, ' ')) AS key_value, count(*) AS lookup_rows, count(DISTINCT row({attribute_columns})) AS variants
      FROM {table} WHERE {lookup_key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"""
    for table, lookup_key, flight_columns, attribute_columns in [
        ("planes", "tailnum", "TailNum", _PLANE_ATTRIBUTES),
        (
            "airports",
            "iata",
            "Origin, Dest",
            "airport, city, state, country, lat, long",
        ),
        ("carriers", "Code", "UniqueCarrier", "Description"),
    ]
)

LOOKUP_PARITY = f"""
SELECT exact_matches, normalized_matches, count(*) AS flight_count, count(DISTINCT TailNum) AS tail_count,
       avg(ArrDelay) AS mean_arr_delay
FROM (SELECT TailNum, ArrDelay, (SELECT count(*) FROM {USABLE_PLANES} WHERE plane_key = f.TailNum) AS exact_matches,
             (SELECT count(*) FROM {USABLE_PLANES}
              WHERE upper(trim(plane_key, ' ')) = upper(trim(f.TailNum, ' '))) AS normalized_matches
      FROM flights f WHERE {IS_COMPLETED})
GROUP BY exact_matches, normalized_matches"""

_AGES = f"""
SELECT {FLIGHT_KEY}, TailNum, {PLANE_AGE} AS known_age
FROM flights JOIN {USABLE_PLANES} ON TailNum = plane_key WHERE {IS_COMPLETED}"""

FREQUENT_AGES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, known_age NULLS LAST)::INT AS position,
       known_age AS PlaneAge, count(*) AS flight_count
FROM ({_AGES}) GROUP BY known_age QUALIFY position <= 10"""

MEDIAN_FILLED_AGES = f"""
WITH possible AS (SELECT * FROM ({_AGES}) WHERE coalesce(known_age, 0) >= 0)
SELECT *, coalesce(known_age, {lower_median_sql("known_age", "possible")}) AS PlaneAge FROM possible"""
