"""Column names and declared schemas shared by the jobs."""

from pyspark.sql import types as T

INVOICE_NO = "InvoiceNo"
STOCK_CODE = "StockCode"
DESCRIPTION = "Description"
QUANTITY = "Quantity"
INVOICE_DATE = "InvoiceDate"
UNIT_PRICE = "UnitPrice"
CUSTOMER_ID = "CustomerID"
COUNTRY = "Country"
LOADED_AT = "LoadedAt"

# The eight columns an export carries, in export order.
SOURCE_COLUMNS = [
    INVOICE_NO,
    STOCK_CODE,
    DESCRIPTION,
    QUANTITY,
    INVOICE_DATE,
    UNIT_PRICE,
    CUSTOMER_ID,
    COUNTRY,
]
LINE_COLUMNS = SOURCE_COLUMNS + [LOADED_AT]

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField(INVOICE_NO, T.StringType()),
        T.StructField(STOCK_CODE, T.StringType()),
        T.StructField(DESCRIPTION, T.StringType()),
        T.StructField(QUANTITY, T.IntegerType()),
        T.StructField(INVOICE_DATE, T.StringType()),
        T.StructField(UNIT_PRICE, T.DoubleType()),
        T.StructField(CUSTOMER_ID, T.LongType()),
        T.StructField(COUNTRY, T.StringType()),
    ]
)
LINE_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + [T.StructField(LOADED_AT, T.TimestampNTZType())])

# Features used for clustering, in model order.
FEATURES = ["Recency", "Frequency", "Monetary"]

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("cluster_label", T.IntegerType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("feature_means", T.ArrayType(T.DoubleType())),
        T.StructField("feature_stds", T.ArrayType(T.DoubleType())),
        T.StructField("centre", T.ArrayType(T.DoubleType())),
        T.StructField("members", T.LongType()),
        T.StructField("on_invalid", T.StringType()),
    ]
)
