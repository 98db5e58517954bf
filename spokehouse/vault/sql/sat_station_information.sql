WITH hashed AS (
    SELECT
        md5(upper(trim(short_name, ' '))) AS h_station_hashkey,
        station_id, name, lat, lon, station_type, electric_bike_surcharge_waiver, has_kiosk, rental_methods,
        ts AS load_dts,
        'stg_station_information' AS record_source,
        md5(concat(
            station_id,
            name,
            regexp_replace(lat::VARCHAR::DECIMAL(38, 20)::VARCHAR, '\.?0*$', ''),
            regexp_replace(lon::VARCHAR::DECIMAL(38, 20)::VARCHAR, '\.?0*$', ''),
            station_type,
            electric_bike_surcharge_waiver,
            has_kiosk,
            array_to_string(rental_methods, ',')
        )) AS hash_diff
    FROM stg_station_information
)
SELECT DISTINCT * FROM hashed QUALIFY load_dts = min(load_dts) OVER (PARTITION BY hash_diff)
