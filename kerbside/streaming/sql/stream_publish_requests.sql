-- Each request's status, and its booking id if the body gives one as a string.
SELECT
    request_id,
    if(doc IS NULL, 500, 200) AS status_code,
    CASE WHEN json_type(doc, '$.Booking_ID') = 'VARCHAR' THEN doc ->> 'Booking_ID' END AS booking_id
FROM (SELECT request_id, TRY_CAST(coalesce(body, '{}') AS JSON) AS doc FROM ride_requests)
