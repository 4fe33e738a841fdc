"""Declared schemas of the stored tables; readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_COLUMNS = (
    "id",
    "timestamp",
    "type",
    "status",
    "domain",
    "client",
    "forward",
    "additional_info",
    "reply_type",
    "reply_time",
    "dnssec",
    "list_id",
    "ede",
)

DNS_LOGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("domain", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("forward", T.StringType()),
        T.StructField("additional_info", T.StringType()),
        T.StructField("reply_type", T.IntegerType()),
        T.StructField("reply_time", T.FloatType()),
        T.StructField("dnssec", T.IntegerType()),
        T.StructField("list_id", T.IntegerType()),
        T.StructField("ede", T.IntegerType()),
    ]
)

STORED_LOGS = T.StructType(list(DNS_LOGS.fields) + [T.StructField("log_date", T.DateType())])

STATUS_CODES = T.StructType(
    [
        T.StructField("status_id", T.IntegerType()),
        T.StructField("status_name", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

NETWORK_DEVICES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("hwaddr", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("friendly_name", T.StringType()),
        T.StructField("last_seen", T.TimestampNTZType()),
        T.StructField("device_type", T.StringType()),
    ]
)

DEVICE_OBSERVATIONS = T.StructType(
    [
        T.StructField("hwaddr", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("seen_at", T.TimestampNTZType()),
    ]
)

DEVICE_LABELS = T.StructType(
    [T.StructField("ip", T.StringType()), T.StructField("friendly_name", T.StringType())]
)

DEVICE_CLASSES = T.StructType(
    [
        T.StructField("list_no", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]
)

RESOLUTIONS = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("ip", T.StringType())]
)

GEO_BLOCKS = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
    ]
)

SCHEMAS = {
    "dns_logs": DNS_LOGS,
    "status_codes": STATUS_CODES,
    "network_devices": NETWORK_DEVICES,
    "device_observations": DEVICE_OBSERVATIONS,
    "device_labels": DEVICE_LABELS,
    "device_classes": DEVICE_CLASSES,
    "resolutions": RESOLUTIONS,
    "geo_blocks": GEO_BLOCKS,
}

# Categories a device may carry.
DEVICE_CATEGORIES = ("IoT", "Human Device", "Infrastructure")
