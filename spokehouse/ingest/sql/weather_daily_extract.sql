SELECT * FROM city_weather WHERE year(date_key) = 2024
