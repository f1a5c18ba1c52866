"""Reports over all sales: at the customer version of their day, by month,
region and category, and at their last reported quantity and price.

Some customers, stores and products hold a large share of all sales. Each job
first reduces what it looks up or counts to distinct values, which Spark does
before the shuffle, so that no group is the work of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import amount, nulls_last_key
from starload.operators.dimensions import build_facts, conform
from starload.operators.rows import latest_per_key
from starload.plans.asof import AsOf
from starload.sources.deliveries import LAST_RUN_DATE
from starload.sources.feeds import PRODUCTS, SALES, read_feed, typed, with_delivery_ts

#: Space, tab and no-break space, which surround some regions and categories.
PADDING = " \t\u00a0"


def all_versions(dim_customer: DataFrame) -> DataFrame:
    """One row for each customer, with all versions in ``CustomerSK``: one for each run at most.

    A sale then meets its customer once, whatever its date, and the sales of a
    customer who has very many can be split between tasks."""
    return dim_customer.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.collect_list(F.struct("StartDate", "EndDate", "CustomerSK")).alias("CustomerSK"), F.lit(1).alias("IsActive"))


def fact_point_in_time(spark: SparkSession, data_dir: str, run_date: str = str(LAST_RUN_DATE)) -> DataFrame:
    """``fact_sales`` after ``run_date`` with the customer version that was
    valid on each sale's date instead of the current one; NULL where none was."""
    state = AsOf(spark, data_dir, run_date=run_date)
    facts = build_facts(state.numbered_sales(), all_versions(state.dim_customer()), state.dim_product(), state.dim_store(),
                        keep=("SalesSK",))
    valid = F.filter("CustomerSK", lambda v: F.col("TxnDate").between(v["StartDate"], v["EndDate"]))
    return conform(facts.withColumn("CustomerSK", F.get(valid, F.lit(0))["CustomerSK"]), "fact_sales")


def star_sales_report(spark: SparkSession, data_dir: str, run_date: str = str(LAST_RUN_DATE)) -> DataFrame:
    """Facts, units, revenue and buying customers by month, region and
    category, whose spellings are brought together. Facts are first summed for
    each customer of a group, then the customers are counted with the sums."""
    state = AsOf(spark, data_dir, run_date=run_date)
    plain = lambda c: F.btrim(F.lower(c), F.lit(PADDING))
    rows = (state.numbered_facts("CustomerID")
            .withColumn("CustomerID", F.when(F.col("CustomerSK").isNotNull(), F.col("CustomerID")))
            .join(state.dim_store().select("StoreSK", plain("Region").alias("region")), "StoreSK", "left")
            .join(state.dim_product().select("ProductSK", plain("Category").alias("category")), "ProductSK", "left"))
    group = [F.trunc("TxnDate", "month").alias("month"), "region", "category"]
    per_customer = rows.groupBy(*group, "CustomerID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("units"), F.sum("Amount").alias("revenue"))
    return per_customer.groupBy("month", "region", "category").agg(
        F.sum("n").alias("n_sales"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.count("CustomerID").alias("n_customers"))


def last_reported_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction as its last delivery reports it, corrections included
    that the daily load never takes, valued at the product's last usable price;
    beside it the amount in ``fact_sales`` after the last run."""
    lines = with_delivery_ts(read_feed(spark, data_dir, SALES)).where(F.col(SALES.key).isNotNull())
    newest = F.col("delivery_ts").desc_nulls_last()
    sales = latest_per_key(typed(lines, SALES, keep=("delivery_ts",)), [SALES.key], [newest, *nulls_last_key(*SALES.attributes)])
    prices = typed(with_delivery_ts(read_feed(spark, data_dir, PRODUCTS)), PRODUCTS, keep=("delivery_ts",)).where(
        F.col("ProductID").isNotNull() & F.col("UnitPrice").isNotNull())
    last_price = latest_per_key(prices, ["ProductID"], [newest, F.col("UnitPrice").asc()]).select("ProductID", "UnitPrice")
    loaded = AsOf(spark, data_dir, run_date=LAST_RUN_DATE).fact_build().select("TransactionID", F.col("Amount").alias("loaded_amount"))
    # By transaction first: the sales are dealt by it already.
    return sales.join(loaded, "TransactionID", "left").join(last_price, "ProductID", "left").select(
        "TransactionID", "ProductID", "Quantity", "UnitPrice", amount("Quantity", "UnitPrice").alias("Amount"), "loaded_amount")
