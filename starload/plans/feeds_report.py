"""Jobs over the delivered feed lines themselves: typing checks, validation,
per-file profiles and the load log. All are single passes with grouped
aggregates; none depends on warehouse state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import date_from_text, delivery_ts_from_name, price_from_text
from starload.operators.quality import EARLIEST_TXN_DATE
from starload.sources.deliveries import FIRST_RUN_DATE, LAST_RUN_DATE, daily_file_log, delivery_files
from starload.sources.feeds import FEEDS, PRODUCTS, SALES, read_feed
from starload.sources.warehouse import scratch_dir


def price_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product line's raw price text, its DECIMAL(10,2) value and whether it is usable."""
    lines = read_feed(spark, data_dir, PRODUCTS)
    price = price_from_text(F.col("UnitPrice"))
    return lines.select("ProductID", "source_file", F.col("UnitPrice").alias("price_text"),
                        price.alias("UnitPrice"), price.isNotNull().alias("valid"))


def txn_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line's raw date text and its strict yyyy-MM-dd parse."""
    lines = read_feed(spark, data_dir, SALES)
    d = date_from_text(F.col("TxnDate"))
    return lines.select("TransactionID", "source_file", F.col("TxnDate").alias("date_text"),
                        d.alias("TxnDate"), d.isNotNull().alias("valid"))


def flag_sales_lines(lines: DataFrame, earliest: dt.date = EARLIEST_TXN_DATE) -> DataFrame:
    """One row per sales line and broken rule: source_file, TransactionID, reason."""
    d = date_from_text(F.col("TxnDate"))
    delivered_on = F.to_date(delivery_ts_from_name(F.col("source_file")))
    q = F.col("Quantity")
    reasons = F.array(
        F.when(F.col("TransactionID").isNull(), F.lit("null_transaction_id")),
        F.when(F.col("CustomerID").isNull(), F.lit("null_customer")),
        F.when(F.col("ProductID").isNull(), F.lit("null_product")),
        F.when(F.col("StoreID").isNull(), F.lit("null_store")),
        F.when(q.isNull() | (q <= 0), F.lit("bad_quantity")),
        F.when(d.isNull(), F.lit("bad_date")),
        F.when(d.isNotNull() & ((d < F.lit(earliest)) | (d > delivered_on)), F.lit("date_out_of_range")),
    )
    return (lines.select("source_file", "TransactionID", F.explode(F.array_compact(reasons)).alias("reason")))


def sales_line_validation(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Sales lines that break a rule the warehouse later enforces, one row per
    rule broken, written to a quarantine table for follow-up with the source."""
    flagged = flag_sales_lines(read_feed(spark, data_dir, SALES))
    path = quarantine_dir or scratch_dir(spark, "quarantine")
    flagged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: delivery time, lines, NULL keys, distinct keys and
    exactly repeated lines. Three chained grouped aggregates, each combined
    map-side; no file's lines are ever gathered in one place."""
    parts = []
    for feed in FEEDS:
        lines = read_feed(spark, data_dir, feed)
        cols = [c for c in lines.columns if c != "source_file"]
        key = cols[0]
        whole = lines.groupBy("source_file", *cols).agg(F.count(F.lit(1)).alias("n"))
        per_key = whole.groupBy("source_file", key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
        parts.append(per_key.groupBy("source_file").agg(
            F.sum("n").alias("n_lines"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("n_null_key"),
            F.count(F.col(key)).alias("n_keys"),
            F.sum("n_distinct").alias("n_distinct"),
        ).withColumn("feed", F.lit(feed.name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "feed", "source_file", delivery_ts_from_name(F.col("source_file")).alias("delivery_ts"),
        F.col("n_lines").cast("long"), F.col("n_null_key").cast("long"), F.col("n_keys").cast("long"),
        (F.col("n_lines") - F.col("n_distinct")).cast("long").alias("n_repeated"),
    )


def delivery_load_log(spark: SparkSession, data_dir: str, log_dir: str | None = None,
                      first: dt.date = FIRST_RUN_DATE, last: dt.date = LAST_RUN_DATE) -> DataFrame:
    """For every delivery file of every feed, the daily run that loaded it, or
    that a newer file superseded it before the next run. Kept as a table."""
    log = daily_file_log(delivery_files(spark, data_dir), first, last).select(
        "feed", "source_file", "delivery_ts", "loaded_on", "status", F.col("n_lines").cast("long"))
    path = log_dir or scratch_dir(spark, "load_log")
    log.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the jobs above, over the feed tables as views.

PRICE_CAST_SQL = r"""
SELECT ProductID, source_file, UnitPrice AS price_text,
       CASE WHEN regexp_matches(UnitPrice, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
            THEN TRY_CAST(regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS UnitPrice,
       CASE WHEN regexp_matches(UnitPrice, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
            THEN TRY_CAST(regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END IS NOT NULL AS valid
FROM product_feed
"""

TXN_DATE_PARSE_SQL = r"""
SELECT TransactionID, source_file, TxnDate AS date_text,
       CASE WHEN regexp_matches(TxnDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TxnDate NOT LIKE '0000%'
            THEN TRY_CAST(TxnDate AS DATE) END AS TxnDate,
       CASE WHEN regexp_matches(TxnDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TxnDate NOT LIKE '0000%'
            THEN TRY_CAST(TxnDate AS DATE) END IS NOT NULL AS valid
FROM sales_feed
"""

SALES_LINE_VALIDATION_SQL = r"""
WITH l AS (
  SELECT *,
         CASE WHEN regexp_matches(TxnDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TxnDate NOT LIKE '0000%'
              THEN TRY_CAST(TxnDate AS DATE) END AS d,
         CAST(try_strptime(regexp_extract(source_file, '_([0-9]{14})\.csv$', 1), '%d%m%Y%H%M%S') AS DATE) AS delivered
  FROM sales_feed)
SELECT source_file, TransactionID, 'null_transaction_id' AS reason FROM l WHERE TransactionID IS NULL
UNION ALL SELECT source_file, TransactionID, 'null_customer' FROM l WHERE CustomerID IS NULL
UNION ALL SELECT source_file, TransactionID, 'null_product' FROM l WHERE ProductID IS NULL
UNION ALL SELECT source_file, TransactionID, 'null_store' FROM l WHERE StoreID IS NULL
UNION ALL SELECT source_file, TransactionID, 'bad_quantity' FROM l WHERE Quantity IS NULL OR Quantity <= 0
UNION ALL SELECT source_file, TransactionID, 'bad_date' FROM l WHERE d IS NULL
UNION ALL SELECT source_file, TransactionID, 'date_out_of_range' FROM l
  WHERE d IS NOT NULL AND (d < DATE '2020-01-01' OR d > delivered)
"""

DELIVERY_PROFILE_SQL = r"""
WITH p AS (
  SELECT 'customers' AS feed, source_file, count(*) AS n_lines,
         count(*) FILTER (WHERE CustomerID IS NULL) AS n_null_key, count(DISTINCT CustomerID) AS n_keys,
         count(*) - count(DISTINCT (CustomerID, CustomerName, Email, City, Address, LastUpdated)) AS n_repeated
  FROM customer_feed GROUP BY source_file
  UNION ALL
  SELECT 'products', source_file, count(*), count(*) FILTER (WHERE ProductID IS NULL), count(DISTINCT ProductID),
         count(*) - count(DISTINCT (ProductID, ProductName, Category, UnitPrice))
  FROM product_feed GROUP BY source_file
  UNION ALL
  SELECT 'stores', source_file, count(*), count(*) FILTER (WHERE StoreID IS NULL), count(DISTINCT StoreID),
         count(*) - count(DISTINCT (StoreID, StoreName, Region))
  FROM store_feed GROUP BY source_file
  UNION ALL
  SELECT 'sales', source_file, count(*), count(*) FILTER (WHERE TransactionID IS NULL),
         count(DISTINCT TransactionID),
         count(*) - count(DISTINCT (TransactionID, CustomerID, ProductID, StoreID, Quantity, TxnDate))
  FROM sales_feed GROUP BY source_file)
SELECT feed, source_file,
       try_strptime(regexp_extract(source_file, '_([0-9]{14})\.csv$', 1), '%d%m%Y%H%M%S') AS delivery_ts,
       n_lines, n_null_key, n_keys, n_repeated
FROM p
"""

DELIVERY_LOAD_LOG_SQL = r"""
WITH f AS (
  SELECT 'customers' AS feed, source_file, count(*) AS n_lines FROM customer_feed GROUP BY source_file
  UNION ALL SELECT 'products', source_file, count(*) FROM product_feed GROUP BY source_file
  UNION ALL SELECT 'stores', source_file, count(*) FROM store_feed GROUP BY source_file
  UNION ALL SELECT 'sales', source_file, count(*) FROM sales_feed GROUP BY source_file),
t AS (
  SELECT *, try_strptime(regexp_extract(source_file, '_([0-9]{14})\.csv$', 1), '%d%m%Y%H%M%S') AS delivery_ts
  FROM f),
w AS (
  SELECT *, CASE WHEN delivery_ts IS NOT NULL
                 THEN greatest(CAST(delivery_ts - INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND AS DATE) + 1,
                               DATE '2024-02-01') END AS window_date
  FROM t),
r AS (
  SELECT *, row_number() OVER (PARTITION BY feed, window_date ORDER BY delivery_ts DESC, source_file DESC) AS rk
  FROM w)
SELECT feed, source_file, delivery_ts,
       CASE WHEN rk = 1 AND window_date <= DATE '2024-03-19' THEN window_date END AS loaded_on,
       CASE WHEN window_date IS NULL THEN 'undated' WHEN window_date > DATE '2024-03-19' THEN 'pending'
            WHEN rk = 1 THEN 'loaded' ELSE 'superseded' END AS status,
       n_lines
FROM r
"""
