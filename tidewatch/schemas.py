"""Fixed schemas: the broker record layout and the typed boat records."""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# The broker record layout, the same columns a Kafka source yields with headers.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

MESSAGE_KEY = ["topic", "partition", "offset"]

# Topic names of the boat feeds.
SPEEDBOAT_TOPIC = "raw_speedboat_data"
SAILBOAT_TOPIC = "raw_sailboat_data"
BOAT_TOPIC = "boat_data"
DETECTION_TOPIC = "boats_detected"

# Column order of the typed tables.
SPEEDBOAT_COLUMNS = ["topic", "partition", "offset", "ts", "name", "x", "y", "vx", "vy", "t"]
SAILBOAT_COLUMNS = ["topic", "partition", "offset", "ts", "name", "x", "y", "t"]
BOAT_COLUMNS = ["topic", "partition", "offset", "ts", "name", "type", "x", "y", "vx", "vy",
                "orientation", "t", "colliding"]
ENRICHED_COLUMNS = ["topic", "partition", "offset", "name", "type", "x", "y", "vx", "vy",
                    "orientation", "t"]
