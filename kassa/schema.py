"""Field names, Spark schemas and keys of every input and output store."""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC = "financial_transactions"
INDEX_NAME = "transactions"

# Payload field names as the producer writes them, paired with the relational
# column names, in the column order of the transactions table.
FIELD_COLUMNS = [
    ("transactionId", "transaction_id"),
    ("productId", "product_id"),
    ("productName", "product_name"),
    ("productPrice", "product_price"),
    ("productQuantity", "product_quantity"),
    ("productBrand", "product_brand"),
    ("totalAmount", "total_amount"),
    ("currency", "currency"),
    ("customerId", "customer_id"),
    ("transactionDate", "transaction_date"),
    ("payMethod", "pay_method"),
]
PAYLOAD_FIELDS = [f for f, _ in FIELD_COLUMNS]
TXN_COLUMNS = [c for _, c in FIELD_COLUMNS]
FIELD_OF = {c: f for f, c in FIELD_COLUMNS}

# Key order of the producer's message value (total last, as it is added after
# the other fields are generated).
PRODUCER_FIELD_ORDER = [
    "transactionId", "productId", "productName", "productPrice", "productQuantity",
    "productBrand", "currency", "customerId", "transactionDate", "payMethod", "totalAmount",
]

STRING_FIELDS = ["transactionId", "productId", "productName", "productBrand",
                 "currency", "customerId", "payMethod"]
DOUBLE_FIELDS = ["productPrice", "totalAmount"]
INT_FIELDS = ["productQuantity"]
REQUIRED_FIELDS = ["transactionId", "productName", "transactionDate"]

TXN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("product_quantity", T.IntegerType()),
    T.StructField("product_brand", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("pay_method", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Position of a message in the topic; unique per message.
MESSAGE_POSITION = ["partition", "offset"]
# Arrival order of messages across partitions.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

CATEGORY_TOTALS_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("total_sales", T.DoubleType()),
])
DAY_TOTALS_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("total_sales", T.DoubleType()),
])
MONTH_TOTALS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("total_sales", T.DoubleType()),
])
INDEX_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("index", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("seq_no", T.LongType()),
    T.StructField("source", T.StringType()),
])

# Primary keys of the output stores.
TXN_KEY = ["transaction_id"]
CATEGORY_KEY = ["transaction_date", "category"]
DAY_KEY = ["transaction_date"]
MONTH_KEY = ["year", "month"]
INDEX_KEY = ["id"]

# Store name -> (schema, key), for table creation and upserts.
STORES = {
    "transactions": (TXN_SCHEMA, TXN_KEY),
    "sales_per_category": (CATEGORY_TOTALS_SCHEMA, CATEGORY_KEY),
    "sales_per_day": (DAY_TOTALS_SCHEMA, DAY_KEY),
    "sales_per_month": (MONTH_TOTALS_SCHEMA, MONTH_KEY),
}
