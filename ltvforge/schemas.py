"""Declared schemas of the event log, the delivered files and the normalized tables."""

from pyspark.sql import types as T

S = T.StringType()

# Payload fields of one event object, as text.
EVENT_FIELDS = [
    "type", "verb", "key", "event_time", "customer_id", "last_name", "adr_city",
    "adr_state", "tags", "camera_make", "camera_model", "total_amount",
]

EVENT_OBJECT = T.StructType([T.StructField(f, S, True) for f in EVENT_FIELDS])

EVENT_LOG = T.StructType(
    [T.StructField("seq", T.LongType(), True), T.StructField("batch", S, True)]
    + [T.StructField(f, S, True) for f in EVENT_FIELDS]
)

EVENT_FILES = T.StructType([T.StructField("file_name", S, True), T.StructField("body", S, True)])

MONEY = T.DecimalType(18, 2)

TABLES = {
    "regions": T.StructType([
        T.StructField("region_id", T.LongType()),
        T.StructField("region_id_short_name", S),
        T.StructField("region_name", S),
        T.StructField("region_country", S),
    ]),
    "cities": T.StructType([
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", S),
        T.StructField("region_id", T.LongType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", S),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("last_name", S),
        T.StructField("city_id", T.LongType()),
    ]),
    "site_visits": T.StructType([
        T.StructField("customer_id", S),
        T.StructField("visit_time", T.TimestampType()),
        T.StructField("page_id", S),
        T.StructField("tags", S),
    ]),
    "camera_makers": T.StructType([
        T.StructField("camera_maker_id", T.LongType()),
        T.StructField("camera_maker_name", S),
    ]),
    "camera_models": T.StructType([
        T.StructField("camera_model_id", T.LongType()),
        T.StructField("camera_maker_id", T.LongType()),
        T.StructField("camera_model_name", S),
    ]),
    "images": T.StructType([
        T.StructField("image_id", S),
        T.StructField("customer_id", S),
        T.StructField("upload_time", T.TimestampType()),
        T.StructField("camera_model_id", T.LongType()),
    ]),
    "order_versions": T.StructType([
        T.StructField("order_id", S),
        T.StructField("version", T.IntegerType()),
        T.StructField("order_time", T.TimestampType()),
        T.StructField("customer_id", S),
        T.StructField("amount", MONEY),
    ]),
}

TABLE_NAMES = list(TABLES)

# Primary keys of the normalized tables.
PRIMARY_KEYS = {
    "regions": ["region_id"],
    "cities": ["city_id"],
    "customers": ["customer_id"],
    "site_visits": ["customer_id", "visit_time"],
    "camera_makers": ["camera_maker_id"],
    "camera_models": ["camera_model_id"],
    "images": ["image_id"],
    "order_versions": ["order_id", "version"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("cities", "region_id", "regions", "region_id"),
    ("customers", "city_id", "cities", "city_id"),
    ("site_visits", "customer_id", "customers", "customer_id"),
    ("images", "customer_id", "customers", "customer_id"),
    ("order_versions", "customer_id", "customers", "customer_id"),
    ("camera_models", "camera_maker_id", "camera_makers", "camera_maker_id"),
    ("images", "camera_model_id", "camera_models", "camera_model_id"),
]
