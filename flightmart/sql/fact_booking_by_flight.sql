-- with: full_load
SELECT flight_id, departure_date_key, airline_id, booking_count, booked_seat_count, total_revenue, average_price, min_price, max_price FROM fb
