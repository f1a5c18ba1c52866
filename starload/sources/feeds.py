"""The four source feeds and their raw tables.

A feed is a stream of headed CSV deliveries named ``<prefix>_DDMMYYYYHHMMSS.csv``.
The raw tables keep one row per delivered CSV line plus ``source_file``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import delivery_ts_from_name, price_from_text


@dataclass(frozen=True)
class Feed:
    name: str           # feed name used in reports
    prefix: str         # file-name prefix of its deliveries
    table: str          # raw (bronze) table it loads
    raw_source: str     # table of delivered lines, one row per CSV line
    key: str            # natural key
    columns: tuple[str, ...]  # delivered columns, key first
    upsert: bool        # True: overwrite matched keys; False: insert new keys only

    @property
    def attributes(self) -> list[str]:
        return [c for c in self.columns if c != self.key]


# The four feeds: name, file-name prefix, bronze table, raw line table, key, columns, load rule.
CUSTOMERS = Feed("customers", "customers_src", "raw_customers", "customer_feed", "CustomerID",
                 ("CustomerID", "CustomerName", "Email", "City", "Address", "LastUpdated"), True)
PRODUCTS = Feed("products", "products_src", "raw_products", "product_feed", "ProductID",
                ("ProductID", "ProductName", "Category", "UnitPrice"), False)
STORES = Feed("stores", "stores_src", "raw_stores", "store_feed", "StoreID",
              ("StoreID", "StoreName", "Region"), True)
SALES = Feed("sales", "sales_transactions_src", "raw_sales", "sales_feed", "TransactionID",
             ("TransactionID", "CustomerID", "ProductID", "StoreID", "Quantity", "TxnDate"), False)

FEEDS: tuple[Feed, ...] = (CUSTOMERS, PRODUCTS, STORES, SALES)
# The outlet shops deliver the same four feeds, kept in tables of their own.
OUTLET_FEEDS: tuple[Feed, ...] = tuple(replace(f, raw_source=f"outlet_{f.raw_source}") for f in FEEDS)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

INT_COLUMNS = {"CustomerID", "ProductID", "StoreID", "TransactionID", "Quantity"}

# Bronze table schemas: delivered columns typed, plus the load time.
BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": T.StructType([
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("Email", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("LastUpdated", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "raw_products": T.StructType([
        T.StructField("ProductID", T.IntegerType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("UnitPrice", T.DecimalType(10, 2)),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "raw_stores": T.StructType([
        T.StructField("StoreID", T.IntegerType()),
        T.StructField("StoreName", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "raw_sales": T.StructType([
        T.StructField("TransactionID", T.IntegerType()),
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("ProductID", T.IntegerType()),
        T.StructField("StoreID", T.IntegerType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("TxnDate", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
}


def typed_column(name: str, c: Column | None = None) -> Column:
    """Cast one delivered column to its bronze type: keys and quantity to INT,
    the price through :func:`price_from_text`, everything else kept as text."""
    c = F.col(name) if c is None else c
    if name in INT_COLUMNS:
        return c.cast("int").alias(name)
    if name == "UnitPrice":
        return price_from_text(c.cast("string")).alias(name)
    return c.cast("string").alias(name)


def typed(lines: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pick a feed's declared columns by name and type them; ``keep`` passes
    extra columns (such as ``source_file``) through unchanged."""
    return lines.select(*[typed_column(c) for c in feed.columns], *keep)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """The delivered lines of one feed, as stored in ``<data_dir>/<raw_source>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{feed.raw_source}.parquet")


def with_delivery_ts(lines: DataFrame, name_col: str = "source_file") -> DataFrame:
    return lines.withColumn("delivery_ts", delivery_ts_from_name(F.col(name_col)))
