-- Valid booking rows projected to the ranking inputs.
SELECT year, arr_port, arr_city, pax FROM valid_bookings
