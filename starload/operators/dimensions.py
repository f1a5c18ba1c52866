"""Dimensional loading: cleansing, type-2 and type-1 dimension updates, fact
building and the fact merge. Each operator takes the current table and a
source and returns the next state of the table; nothing is written here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import (
    OPEN_END_DATE, amount, clean_email, date_from_text, nulls_last_key, title_name, trim_spaces,
)
from starload.operators.keys import assign_keys, next_key
from starload.operators.rows import latest_per_key, split_null_keys

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": T.StructType([
        T.StructField("CustomerSK", T.LongType()),
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("Email", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("StartDate", T.DateType()),
        T.StructField("EndDate", T.DateType()),
        T.StructField("IsActive", T.IntegerType()),
    ]),
    "dim_product": T.StructType([
        T.StructField("ProductSK", T.LongType()),
        T.StructField("ProductID", T.IntegerType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("UnitPrice", T.DecimalType(10, 2)),
        T.StructField("EffectiveDate", T.DateType()),
    ]),
    "dim_store": T.StructType([
        T.StructField("StoreSK", T.LongType()),
        T.StructField("StoreID", T.IntegerType()),
        T.StructField("StoreName", T.StringType()),
        T.StructField("Region", T.StringType()),
    ]),
    "fact_sales": T.StructType([
        T.StructField("SalesSK", T.LongType()),
        T.StructField("TransactionID", T.IntegerType()),
        T.StructField("CustomerSK", T.LongType()),
        T.StructField("ProductSK", T.LongType()),
        T.StructField("StoreSK", T.LongType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Amount", T.DecimalType(10, 2)),
        T.StructField("TxnDate", T.DateType()),
    ]),
}

SILVER_TABLES = ("dim_customer", "dim_product", "dim_store", "fact_sales")
CUSTOMER_TEXT = ("CustomerName", "Email", "City", "Address")
TRACKED = ("City", "Address")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a silver table's columns in order, cast to its schema."""
    return df.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in SILVER_SCHEMAS[table].fields])


# ---------------------------------------------------------------- cleansing

def cleanse_customers(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "CustomerName": title_name("CustomerName"),
        "Email": clean_email("Email"),
        "City": trim_spaces("City"),
        "Address": trim_spaces("Address"),
    })


def cleanse_products(df: DataFrame) -> DataFrame:
    return df.withColumns({"ProductName": trim_spaces("ProductName"), "Category": trim_spaces("Category")})


def cleanse_stores(df: DataFrame) -> DataFrame:
    return df.withColumns({"StoreName": trim_spaces("StoreName"), "Region": trim_spaces("Region")})


def latest_raw(raw: DataFrame, key: str) -> DataFrame:
    """Per key (NULLs one group) the row loaded last; ties broken by the other
    columns in table order, ascending, NULLs last."""
    others = [c for c in raw.columns if c not in (key, "ingested_at")]
    return latest_per_key(raw, [key], [F.col("ingested_at").desc(), *nulls_last_key(*others)])


def customer_source(raw_customers: DataFrame) -> DataFrame:
    """Each customer's latest bronze record, cleansed for the dimension."""
    return cleanse_customers(latest_raw(raw_customers, "CustomerID")).select("CustomerID", *CUSTOMER_TEXT)


def product_source(raw_products: DataFrame, run_date: dt.date) -> DataFrame:
    return cleanse_products(latest_raw(raw_products, "ProductID")).select(
        "ProductID", "ProductName", "Category", "UnitPrice", F.lit(run_date).alias("EffectiveDate"))


def store_source(raw_stores: DataFrame) -> DataFrame:
    return cleanse_stores(latest_raw(raw_stores, "StoreID")).select("StoreID", "StoreName", "Region")


# ---------------------------------------------------------------- type 2

def differs(new: Column, old: Column) -> Column:
    """``new <> old`` where a NULL on either side is no difference."""
    return F.coalesce(new != old, F.lit(False))


def changed_customers(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Customers whose source City or Address differs from the active version.

    Inner join on the key, so NULL CustomerIDs never match.
    """
    active = dim.where(F.col("IsActive") == 1).select(
        "CustomerID", "CustomerSK", F.col("City").alias("old_city"), F.col("Address").alias("old_address"))
    src = source.where(F.col("CustomerID").isNotNull()).select(
        "CustomerID", F.col("City").alias("new_city"), F.col("Address").alias("new_address"))
    return (
        active.join(src, "CustomerID")
        .where(differs(F.col("new_city"), F.col("old_city")) | differs(F.col("new_address"), F.col("old_address")))
        .select("CustomerID", "CustomerSK", "old_city", "new_city", "old_address", "new_address")
    )


def scd2_apply(dim: DataFrame, source: DataFrame, run_date: dt.date, start_sk: int) -> DataFrame:
    """One type-2 update: expire changed active versions (EndDate = run_date - 1)
    and open a version from ``run_date`` for every source row whose key then
    has no active version, NULL keys always. New SKs count up from
    ``start_sk`` in CustomerID order, NULL last. Expiry and new versions come
    out of one plan, so they are written together.
    """
    changed = changed_customers(dim, source).select("CustomerSK", F.lit(True).alias("_expire"))
    expire = F.col("_expire").isNotNull()
    updated = dim.join(changed, "CustomerSK", "left").withColumns({
        "EndDate": F.when(expire, F.date_sub(F.lit(run_date), 1)).otherwise(F.col("EndDate")),
        "IsActive": F.when(expire, F.lit(0)).otherwise(F.col("IsActive")),
    }).drop("_expire")
    still_active = updated.where((F.col("IsActive") == 1) & F.col("CustomerID").isNotNull()).select("CustomerID")
    keyed, nulls = split_null_keys(source, "CustomerID")
    opening = keyed.join(still_active, "CustomerID", "left_anti").unionByName(nulls)
    opened = assign_keys(opening, "CustomerSK", "CustomerID", start_sk).withColumns({
        "StartDate": F.lit(run_date),
        "EndDate": F.lit(OPEN_END_DATE).cast("date"),
        "IsActive": F.lit(1),
    })
    return conform(updated, "dim_customer").unionByName(conform(opened, "dim_customer"))


# ---------------------------------------------------------------- type 1

def scd1_apply(dim: DataFrame, source: DataFrame, table: str, key: str, sk: str, start_sk: int) -> DataFrame:
    """Overwrite the attributes of known keys and keep their SK; insert the
    rest (a NULL key always) with SKs from ``start_sk`` in key order, NULL last."""
    return _upsert_with_keys(dim, source, table, key, sk, start_sk)


def _upsert_with_keys(target: DataFrame, source: DataFrame, table: str, key: str, sk: str, start_sk: int) -> DataFrame:
    """``target`` with every column of ``source`` taken over where the key is
    known, and new keys added. Existing rows are joined once; new ones are
    found by their keys alone, and only they are numbered."""
    cols = [c for c in source.columns if c != key]
    known, without_key = split_null_keys(conform(target, table), key)
    keyed, null_keys = split_null_keys(source, key)
    found = keyed.selectExpr(key, f"struct({', '.join(cols)}) AS _new")
    kept = [c for c in known.columns if c not in cols]
    updated = known.join(found, key, "left").selectExpr(*kept, *[f"if(_new IS NOT NULL, _new.{c}, {c}) AS {c}" for c in cols])
    new = keyed.join(known.select(key), key, "left_anti").unionByName(null_keys)
    return conform(updated, table).unionByName(without_key).unionByName(conform(assign_keys(new, sk, key, start_sk), table))


# ---------------------------------------------------------------- facts

def latest_sales(raw_sales: DataFrame) -> DataFrame:
    """One row per non-NULL TransactionID: the latest loaded, ties broken by
    CustomerID, ProductID, StoreID, Quantity, TxnDate ascending, NULLs last."""
    keyed = raw_sales.where(F.col("TransactionID").isNotNull())
    return latest_raw(keyed, "TransactionID")


def build_facts(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Resolve each sale to the active customer version, the product (SK and
    price) and the store; derive Amount and parse TxnDate. Misses give NULLs.

    The joins are plain left equi-joins: the optimizer broadcasts a dimension
    only when its measured size allows, and adaptive execution splits the hot
    keys (the web shop, the walk-in customer) of a sort-merge join.
    """
    customers = dim_customer.where((F.col("IsActive") == 1) & F.col("CustomerID").isNotNull()).select(
        "CustomerID", "CustomerSK")
    products = dim_product.where(F.col("ProductID").isNotNull()).select("ProductID", "ProductSK", "UnitPrice")
    stores = dim_store.where(F.col("StoreID").isNotNull()).select("StoreID", "StoreSK")
    return (
        # Dates are parsed first: a large dimension moves every sale, and a date is smaller than its text.
        sales.withColumn("TxnDate", date_from_text("TxnDate"))
        .join(customers, "CustomerID", "left")
        .join(products, "ProductID", "left")
        .join(stores, "StoreID", "left")
        .select(
            "TransactionID", "CustomerSK", "ProductSK", "StoreSK", "Quantity",
            amount("Quantity", "UnitPrice").alias("Amount"),
            "TxnDate",
            *keep,
        )
    )


def fact_merge(fact: DataFrame, built: DataFrame, start_sk: int) -> DataFrame:
    """Upsert built facts on TransactionID: known transactions get every
    measure and foreign key restated and keep SalesSK; new ones get SalesSKs
    from ``start_sk`` in TransactionID order. No fact is deleted."""
    return _upsert_with_keys(fact, built, "fact_sales", "TransactionID", "SalesSK", start_sk)
