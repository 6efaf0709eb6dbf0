-- with: full_load
SELECT CAST(route_key AS INTEGER) AS route_key, from_airport_id, to_airport_id, from_airport_label, to_airport_label,
       from_city, from_country, to_city, to_country, route_label FROM dr
