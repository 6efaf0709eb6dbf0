WITH refs AS (
    SELECT 'flight.from' AS relation, "from" AS v FROM flight WHERE "from" NOT IN (SELECT airport_id FROM airport)
    UNION ALL SELECT 'flight.to', "to" FROM flight WHERE "to" NOT IN (SELECT airport_id FROM airport)
    UNION ALL SELECT 'airline.base_airport', base_airport FROM airline WHERE base_airport NOT IN (SELECT airport_id FROM airport)
    UNION ALL SELECT 'airport_geo.airport_id', airport_id FROM airport_geo WHERE airport_id NOT IN (SELECT airport_id FROM airport)
    UNION ALL SELECT 'flight.airline_id', airline_id FROM flight WHERE airline_id NOT IN (SELECT airline_id FROM airline)
    UNION ALL SELECT 'airplane.airline_id', airline_id FROM airplane WHERE airline_id NOT IN (SELECT airline_id FROM airline)
    UNION ALL SELECT 'flight.airplane_id', airplane_id FROM flight WHERE airplane_id NOT IN (SELECT airplane_id FROM airplane)
    UNION ALL SELECT 'airplane.type_id', type_id FROM airplane WHERE type_id NOT IN (SELECT type_id FROM airplane_type)
    UNION ALL SELECT 'booking.flight_id', flight_id FROM booking WHERE flight_id NOT IN (SELECT flight_id FROM flight)
),
names AS (
    SELECT * FROM (VALUES ('flight.from'), ('flight.to'), ('airline.base_airport'), ('airport_geo.airport_id'),
        ('flight.airline_id'), ('airplane.airline_id'), ('flight.airplane_id'), ('airplane.type_id'), ('booking.flight_id')) t(relation)
)
SELECT n.relation, CAST(count(r.v) AS BIGINT) AS dangling_rows, CAST(count(DISTINCT r.v) AS BIGINT) AS dangling_values
FROM names n LEFT JOIN refs r ON r.relation = n.relation GROUP BY n.relation
