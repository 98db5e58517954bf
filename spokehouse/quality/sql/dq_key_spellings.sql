WITH uses AS (
    SELECT unnest([start_station_id, end_station_id]) AS spelling, true AS in_trip FROM raw_trips
    UNION ALL
    SELECT short_name, false FROM station_listings
),
spellings AS (
    SELECT
        spelling,
        md5(upper(trim(spelling, ' '))) AS h_station_hashkey,
        count(*) FILTER (WHERE in_trip) AS n_trip_uses,
        count(*) FILTER (WHERE NOT in_trip) AS n_feed_uses
    FROM uses
    WHERE spelling IS NOT NULL
    GROUP BY spelling
)
SELECT *, count(*) OVER (PARTITION BY h_station_hashkey) AS n_spellings FROM spellings QUALIFY n_spellings > 1
