"""Fixed schemas of the wire format and the landed tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a transaction on the raw topic, in wire order.
TRANSACTION_FIELDS = [
    ("transaction_id", T.StringType()),
    ("user_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("merchant_id", T.StringType()),
    ("merchant_name", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("device_id", T.StringType()),
    ("device_type", T.StringType()),
    ("event_time", T.LongType()),
    ("is_international", T.BooleanType()),
    ("metadata", T.MapType(T.StringType(), T.StringType())),
]
TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]

# Schema 2 of the wire format adds one optional text field.
CHANNEL_FIELD = ("channel", T.StringType())

TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRANSACTION_FIELDS])
TRANSACTION_SCHEMA_V2 = T.StructType(
    TRANSACTION_SCHEMA.fields + [T.StructField(*CHANNEL_FIELD)])

LANDED_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + [
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

MERCHANT_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("risk_tier", T.StringType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("predicted_at", T.TimestampType()),
    T.StructField("feature_source", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
])

LABEL_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("labeled_at", T.TimestampType()),
])

# The eight raw velocity features, in the model's vector order.
FEATURE_NAMES = [
    "tx_count_30d",
    "avg_amount_30d",
    "stddev_amount_30d",
    "max_amount_30d",
    "unique_devices_30d",
    "unique_countries_30d",
    "intl_tx_count_30d",
    "high_amount_count_30d",
]
