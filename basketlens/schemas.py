"""Column names and Spark types of the warehouse tables."""

from pyspark.sql import types as T

# The six event columns, in table order.
EVENT_COLUMNS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]

# The product attributes enrichment adds, in table order.
ITEM_ATTRIBUTES = ["category_id", "category_code", "brand"]

FACT_COLUMNS = EVENT_COLUMNS + ITEM_ATTRIBUTES

MONEY = T.DecimalType(19, 2)

EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
])

FACT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + ITEM_SCHEMA.fields[1:])

# Raw event fields as text, the shape of a CSV event file before typing.
RAW_EVENT_FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_COLUMNS])

# One raw data line of a landed event file, with its origin.
RAW_EVENT_LINE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + RAW_EVENT_FIELDS.fields
)

RAW_ITEM_FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in ITEM_SCHEMA.names])
