-- The facts that an incremental load appends, with names in place of the surrogate keys.
FROM $facts_by_name ANTI JOIN gold_rides USING (booking_id)
