-- with: full_load
SELECT CAST(airplane_key AS INTEGER) AS airplane_key, airplane_id, capacity, type_id, type_identifier, type_description, airline_id, airline_name FROM dp
