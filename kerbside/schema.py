"""Schemas for ride messages and every table in the lake."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
UTC_TIME = TimestampNTZType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Ride message fields as named by producers, with the data types used for typed decoding.
MESSAGE_FIELDS = {
    "Date": STRING,
    "Time": STRING,
    "Booking_ID": STRING,
    "Booking_Status": STRING,
    "Customer_ID": STRING,
    "Vehicle_Type": STRING,
    "Pickup_Location": STRING,
    "Drop_Location": STRING,
    "Avg_VTAT": DOUBLE,
    "Avg_CTAT": DOUBLE,
    "Cancelled_Rides_by_Customer": INT,
    "Reason_for_cancelling_by_Customer": STRING,
    "Cancelled_Rides_by_Driver": INT,
    "Driver_Cancellation_Reason": STRING,
    "Incomplete_Rides": INT,
    "Incomplete_Rides_Reason": STRING,
    "Booking_Value": DOUBLE,
    "Ride_Distance": DOUBLE,
    "Driver_Ratings": DOUBLE,
    "Customer_Rating": DOUBLE,
    "Payment_Method": STRING,
    "Driver_ID": STRING,
}

COLUMN_TO_FIELD = {field.lower(): field for field in MESSAGE_FIELDS}
RIDE_COLUMNS = tuple(COLUMN_TO_FIELD)
MEASURE_COLUMNS = tuple(
    field.lower() for field, data_type in MESSAGE_FIELDS.items() if data_type == DOUBLE
)
FLAG_COLUMNS = tuple(
    field.lower() for field, data_type in MESSAGE_FIELDS.items() if data_type == INT
)

LOG_POSITION = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("log_time", *LOG_POSITION)

REQUESTS = layout(request_id=STRING, received_at=UTC_TIME, body=STRING)
LOG = layout(log_partition=BIGINT, log_offset=BIGINT, log_time=UTC_TIME, value=BINARY)
ADDED_FIELDS = layout(position=INT, field=STRING)
ERASED_CUSTOMERS = layout(customer_id=STRING)
BRONZE = layout(**dict.fromkeys(RIDE_COLUMNS, STRING))

SILVER = layout(
    booking_id=STRING,
    date=DATE,
    **{
        name: DOUBLE if name in MEASURE_COLUMNS else STRING
        for name in RIDE_COLUMNS
        if name not in ("booking_id", "date")
    },
    year=INT,
    month=INT,
    day=INT,
)

FACT_RIDES = layout(
    booking_id=STRING,
    customer_id=STRING,
    driver_id=STRING,
    date_key=INT,
    time=STRING,
    booking_status=STRING,
    vehicle_type=STRING,
    pickup_location_key=BIGINT,
    drop_location_key=BIGINT,
    avg_vtat=DOUBLE,
    avg_ctat=DOUBLE,
    cancelled_rides_by_customer=STRING,
    reason_for_cancelling_by_customer=STRING,
    cancelled_rides_by_driver=STRING,
    driver_cancellation_reason=STRING,
    incomplete_rides=STRING,
    incomplete_rides_reason=STRING,
    booking_value=DOUBLE,
    ride_distance=DOUBLE,
    driver_ratings=DOUBLE,
    customer_rating=DOUBLE,
    payment_key=BIGINT,
    time_of_day=STRING,
    fare_per_distance=DOUBLE,
)

DIM_CUSTOMER = layout(customer_id=STRING, customer_name=STRING)
DIM_DRIVER = layout(driver_id=STRING, vehicle_type=STRING)
DIM_LOCATION = layout(location_key=BIGINT, location=STRING)
DIM_PAYMENT = layout(payment_key=BIGINT, payment_method=STRING)
DIM_DATE = layout(
    date_key=INT,
    date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=STRING,
    day_of_month=INT,
    day_of_week=INT,
    day_name=STRING,
    week_number=INT,
)

# Maps each foreign key of the fact table to the (dimension table, column) it references.
FOREIGN_KEYS = {
    "customer_id": ("dim_customer", "customer_id"),
    "driver_id": ("dim_driver", "driver_id"),
    "pickup_location_key": ("dim_location", "location_key"),
    "drop_location_key": ("dim_location", "location_key"),
    "payment_key": ("dim_payment", "payment_key"),
    "date_key": ("dim_date", "date_key"),
}
