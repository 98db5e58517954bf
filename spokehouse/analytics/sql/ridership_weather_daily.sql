WITH days AS (
    SELECT
        started_utc::DATE AS date_key,
        count(*) AS n_trips,
        count(*) FILTER (WHERE member_casual = 'casual') AS n_casual
    FROM coded_trips
    WHERE started_at IS NOT NULL
    GROUP BY 1
)
SELECT
    days.*,
    sum(n_trips) OVER (ORDER BY date_key RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS trips_7d_avg,
    tavg_c, prcp_mm, wind_kph
FROM days LEFT JOIN city_weather USING (date_key)
