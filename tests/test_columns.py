import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starload.functions.columns import (
    amount, clean_email, date_from_text, delivery_ts_from_name, price_from_text, title_name, trim_spaces,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_price_from_text(spark):
    cases = {"12": Decimal("12.00"), "12.345": Decimal("12.35"), " 7.50 ": Decimal("7.50"),
             "-3.10": Decimal("-3.10"), "1,299.00": None, "N/A": None, "": None, None: None,
             "123456789.00": None, "99999999.99": Decimal("99999999.99"), "99999999.995": None,
             "0.005": Decimal("0.01"), "1e3": None, "12.": Decimal("12.00")}
    rows = one_col(spark, list(cases)).select("v", price_from_text("v").alias("p")).collect()
    assert {r.v: r.p for r in rows} == cases


def test_date_from_text(spark):
    cases = {"2024-02-29": dt.date(2024, 2, 29), "2023-02-30": None, "2024-1-5": None, " 2024-01-05": None,
             "05-01-2024": None, "2024/01/05": None, "": None, None: None, "2019-12-31": dt.date(2019, 12, 31)}
    rows = one_col(spark, list(cases)).select("v", date_from_text("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_cleansing(spark):
    df = spark.createDataFrame([("  mARY-jane o'NEIL  ", " Ada@Example.COM ", "\tOslo ")], "n string, e string, c string")
    r = df.select(title_name("n").alias("n"), clean_email("e").alias("e"), trim_spaces("c").alias("c")).first()
    assert r.n == "Mary-jane O'neil"
    assert r.e == "ada@example.com"
    assert r.c == "\tOslo"


def test_delivery_ts(spark):
    names = ["customers_src_01022024053000.csv", "customers_src_31022024053000.csv",
             "customers_src_01022024240000.csv", "customers_src_01022024235960.csv",
             "old_customers_src_01022024053000.csv.bak", "customers_src_final.csv"]
    rows = one_col(spark, names).select("v", delivery_ts_from_name("v", "customers_src").alias("t")).collect()
    got = {r.v: r.t for r in rows}
    assert got["customers_src_01022024053000.csv"] == dt.datetime(2024, 2, 1, 5, 30)
    assert got["old_customers_src_01022024053000.csv.bak"] == dt.datetime(2024, 2, 1, 5, 30)
    for bad in names[1:4] + ["customers_src_final.csv"]:
        assert got[bad] is None


def test_amount_is_exact_and_null_safe(spark):
    df = spark.createDataFrame([(3, Decimal("2.50")), (None, Decimal("1.00")), (2, None), (-1, Decimal("4.00")),
                                (9999, Decimal("99999999.99"))], "q int, p decimal(10,2)")
    got = [r.a for r in df.select(amount("q", "p").alias("a")).collect()]
    assert got == [Decimal("7.50"), None, None, Decimal("-4.00"), None]
    assert dict(df.select(amount("q", "p").alias("a")).dtypes)["a"] == "decimal(10,2)"


def test_large_quantities_and_delivery_times_in_another_zone(spark):
    from pyspark.sql import functions as F

    from starload.functions.columns import amount, delivery_ts_from_name

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select 200000000 q, cast(0.01 as decimal(10,2)) p, 'sales_10032024023000.csv' f").select(
            amount("q", "p").cast("string"), delivery_ts_from_name(F.col("f")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2000000.00", "2024-03-10 02:30:00")
