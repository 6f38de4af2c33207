"""Declared schemas of the billing tables."""

from pyspark.sql import types as T

CDR_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sid", T.StringType()),
    T.StructField("un", T.StringType()),
    T.StructField("an", T.StringType()),
    T.StructField("bn", T.StringType()),
    T.StructField("dir", T.ShortType()),
    T.StructField("type", T.ShortType()),
    T.StructField("starttime", T.TimestampNTZType()),
    T.StructField("duration", T.LongType()),
    T.StructField("waitdur", T.LongType()),
    T.StructField("ivrdur", T.LongType()),
    T.StructField("recdur", T.LongType()),
    T.StructField("subtype", T.IntegerType()),
    T.StructField("handlerid", T.IntegerType()),
    T.StructField("tag2", T.StringType()),
    T.StructField("result", T.IntegerType()),
    T.StructField("log", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RESOURCEHANDLERS_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("exportcdr", T.IntegerType()),
])

UN_DATA_SCHEMA = T.StructType([
    T.StructField("phone", T.StringType()),
    T.StructField("un", T.StringType()),
    T.StructField("contract", T.StringType()),
])

QUOTES_SCHEMA = T.StructType([
    T.StructField("un", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("quota_limit", T.IntegerType()),
    T.StructField("on_limit", T.StringType()),
    T.StructField("off_limit", T.StringType()),
])

# The first 19 columns are the enriched record in export layout order.
POOL_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sid", T.StringType()),
    T.StructField("un", T.StringType()),
    T.StructField("an", T.StringType()),
    T.StructField("bn", T.StringType()),
    T.StructField("dir", T.ShortType()),
    T.StructField("type", T.ShortType()),
    T.StructField("starttime", T.TimestampNTZType()),
    T.StructField("duration", T.LongType()),
    T.StructField("ivrdur", T.LongType()),
    T.StructField("recdur", T.LongType()),
    T.StructField("subtype", T.IntegerType()),
    T.StructField("handlerid", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("src_port", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("dst_port", T.StringType()),
])

POOL_SCHEMA = T.StructType(POOL_RECORD_SCHEMA.fields + [T.StructField("exp", T.IntegerType())])

CDR_COLUMNS = CDR_SCHEMA.fieldNames()
POOL_RECORD_COLUMNS = POOL_RECORD_SCHEMA.fieldNames()
POOL_COLUMNS = POOL_SCHEMA.fieldNames()

TABLE_SCHEMAS = {
    "cdr": CDR_SCHEMA,
    "resourcehandlers": RESOURCEHANDLERS_SCHEMA,
    "un_data": UN_DATA_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    "pool": POOL_SCHEMA,
}
