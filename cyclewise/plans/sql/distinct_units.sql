SELECT DISTINCT unit_number FROM engine_readings ORDER BY unit_number
