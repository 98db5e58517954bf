-- The daily weather of the site nearest the city centre.
SELECT obs_date AS date_key, tavg AS tavg_c, tmin, tmax, prcp AS prcp_mm, snow, wdir, wspd AS wind_kph, wpgt, pres, tsun
FROM weather_daily
WHERE wx_station_id = (
    SELECT wx_station_id
    FROM weather_stations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ORDER BY
        sin(radians(latitude - 40.7128) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(40.7128)) * sin(radians(longitude + 74.0060) / 2) ^ 2,
        wx_station_id
    LIMIT 1
)
