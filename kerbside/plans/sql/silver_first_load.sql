-- The smallest cleaned row of each booking. Structs compare field by field, nulls last.
WITH records AS (FROM bronze_rides)
SELECT * FROM $cleaned_records AS ride
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ride) = 1
