SELECT
    coalesce(short_name, '') AS short_name,
    count(*) AS n_listings,
    list_count(flatten(list(rental_methods))) AS n_entries,
    list_sort(list_distinct(flatten(list(rental_methods)))) AS rental_methods
FROM stg_station_information
GROUP BY 1
