"""Small feed tables built by the tests (all names and rows are made up)."""

from __future__ import annotations

CUSTOMER_SCHEMA = ("CustomerID bigint, CustomerName string, Email string, City string, Address string, "
                   "LastUpdated string, source_file string")
PRODUCT_SCHEMA = "ProductID bigint, ProductName string, Category string, UnitPrice string, source_file string"
STORE_SCHEMA = "StoreID bigint, StoreName string, Region string, source_file string"
SALES_SCHEMA = ("TransactionID bigint, CustomerID bigint, ProductID bigint, StoreID bigint, Quantity int, "
                "TxnDate string, source_file string")


def stamp(prefix: str, day: str) -> str:
    """Delivery file name for a ddmmyyyy day at 05:30:00."""
    return f"{prefix}_{day}053000.csv"


def write_feeds(spark, folder: str, customers, products, stores, sales) -> str:
    for name, rows, schema in (("customer_feed", customers, CUSTOMER_SCHEMA),
                               ("product_feed", products, PRODUCT_SCHEMA),
                               ("store_feed", stores, STORE_SCHEMA),
                               ("sales_feed", sales, SALES_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


# Three delivery days: 27 Feb, 1 Mar (after the leap day) and 2 Mar 2024.
D1, D2, D3 = "27022024", "01032024", "02032024"


def scenario(spark, folder: str) -> str:
    c = lambda d: stamp("customers_src", d)
    p = lambda d: stamp("products_src", d)
    s = lambda d: stamp("stores_src", d)
    t = lambda d: stamp("sales_transactions_src", d)
    customers = [
        (1, " aDA lane ", " ADA@Example.com", "Oslo", "1 Elm", "2024-02-27", c(D1)),
        (2, "bo kim", "bo@example.com", "Lima", "2 Oak", "2024-02-27", c(D1)),
        (1, "Ada Lane", "ada@example.com", "Bergen", "1 Elm", "2024-03-01", c(D2)),
        (2, "bo kim", "kim@example.com", "Lima", "2 Oak", "2024-03-01", c(D2)),
        (3, "cy roe", "cy@example.com", "Pune", "3 Ash", "2024-03-01", c(D2)),
        (1, "Ada Lane", "ada@example.com", "Turku", "1 Elm", "2024-03-02", c(D3)),
    ]
    products = [(10, " Pen ", "Office", "2.50", p(D1)), (10, "Pen", "Office", "9.99", p(D2))]
    stores = [(100, " Main ", "North", s(D1)), (100, "Main", "South", s(D2))]
    sales = [
        (1000, 1, 10, 100, 4, "2024-01-15", t(D1)),
        (1000, 1, 10, 100, 9, "2024-01-15", t(D2)),
        (1001, 3, 10, 100, 2, "2024-02-29", t(D2)),
    ]
    return write_feeds(spark, folder, customers, products, stores, sales)
