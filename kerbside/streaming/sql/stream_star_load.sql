-- Rows and keys of silver and the star, once they hold each booking's first message.
WITH silver AS $first_bookings
FROM $table_profile
