WITH flows AS (
    SELECT
        coalesce(origin.region, 'unknown') AS from_region,
        coalesce(destination.region, 'unknown') AS to_region,
        count(*) AS n_trips
    FROM coded_trips
    LEFT JOIN current_regions AS origin ON origin.station_code = start_code
    LEFT JOIN current_regions AS destination ON destination.station_code = end_code
    GROUP BY ALL
)
SELECT
    flows.*,
    flows.n_trips - coalesce(back.n_trips, 0) AS net_trips,
    flows.n_trips / sum(flows.n_trips) OVER (PARTITION BY flows.from_region) AS share
FROM flows LEFT JOIN flows AS back ON back.from_region = flows.to_region AND back.to_region = flows.from_region
