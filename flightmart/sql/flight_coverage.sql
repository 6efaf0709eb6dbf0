-- with: demo_state
SELECT CAST(count(*) AS BIGINT) AS dw_flights, min(departure) AS dw_min_departure, max(departure) AS dw_max_departure FROM dfl
