"""Declared schemas of the transaction tables.

Declaring the schema lets every read skip the inference pass (a full extra
scan of a CSV export) and pins the types the jobs rely on, whatever the file
footer says.
"""

from pyspark.sql import types as T

# Columns shared by both raw exports and the landing feed, in export order.
_TRANSACTION_FIELDS = [
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
]

# Raw training or held-out export: the blank-header line number, then the fields.
EXPORT_SCHEMA = T.StructType([T.StructField("row_idx", T.LongType())] + _TRANSACTION_FIELDS)

# Landing feed: transaction id first, the file number and landing time, then the
# export fields without the line number.
FEED_SCHEMA = T.StructType(
    [T.StructField("trans_num", T.StringType()),
     T.StructField("file_seq", T.IntegerType()),
     T.StructField("landed_at", T.TimestampNTZType())]
    + [f for f in _TRANSACTION_FIELDS if f.name != "trans_num"])

MODEL_GRID_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("max_bins", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "txn_train": EXPORT_SCHEMA,
    "txn_test": EXPORT_SCHEMA,
    "txn_feed": FEED_SCHEMA,
    "model_grid": MODEL_GRID_SCHEMA,
}

# Numeric columns of a raw export, in export order.
NUMERIC_EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields
                          if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType))]
STRING_EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields
                         if isinstance(f.dataType, T.StringType)]
