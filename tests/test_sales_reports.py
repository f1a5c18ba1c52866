"""Reports over all sales, with results worked out by hand. All rows are made up for the tests."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from feeds_fixture import stamp, write_feeds
from starload.plans.sales_reports import fact_point_in_time, last_reported_sales, star_sales_report


@pytest.fixture(scope="module")
def feeds(spark):
    c, p, s, t = (lambda n, x=x: stamp(x, f"{n:02}022024")
                  for x in ("customers_src", "products_src", "stores_src", "sales_transactions_src"))
    late = "sales_transactions_src_04022024114210.csv"  # superseded the next morning, so no run loads it
    return write_feeds(
        spark, tempfile.mkdtemp(prefix="reports-"),
        [(1, "Ann", "a@b.c", "Oslo", "1 Elm", None, c(1)), (2, "Bo", "b@b.c", "Rome", "2 Elm", None, c(1)),
         (1, "Ann", "a@b.c", "Lima", "1 Elm", None, c(3))],
        [(10, "Pen", " Office ", "2.50", p(1)), (11, "Ink", "office\t", "4.00", p(1)), (10, "Pen", "Office", "3.00", p(3)),
         (10, "Pen", "Office", "2.90", p(3)), (10, "Pen", "Office", "N/A", p(4))],
        [(100, "Main", " North", s(1)), (101, "Side", "north ", s(1))],
        [(1000, 1, 10, 100, 4, "2024-02-01", t(1)), (1001, 1, 11, 101, 1, "2024-02-03", t(3)),
         (1002, 2, 11, 100, 2, "2024-02-02", t(3)), (1003, None, 99, 100, 5, "unknown", t(3)),
         (1004, 1, 11, 101, 3, "2024-01-31", t(3)), (1000, 1, 10, 100, 5, "2024-02-01", late),
         (1000, 1, 10, 100, 5, "2024-02-01", late), (1002, 2, 11, 100, 2, "2024-02-02", t(5))])


def test_sales_at_the_version_of_their_day(spark, feeds):
    got = {r.TransactionID: r for r in fact_point_in_time(spark, feeds).collect()}
    # Customer 1 lived in Oslo (1) until 2 February, then in Lima (3); before the first load there is no version.
    assert {k: r.CustomerSK for k, r in got.items()} == {1000: 1, 1001: 3, 1002: 2, 1003: None, 1004: None}
    assert got[1000].Amount == D("10.00") and got[1003].TxnDate is None


def test_report_by_month_region_and_category(spark, feeds):
    got = {(r.month, r.region, r.category): tuple(r)[3:] for r in star_sales_report(spark, feeds).collect()}
    assert got == {(dt.date(2024, 2, 1), "north", "office"): (3, 7, D("22.00"), 2),
                   (dt.date(2024, 1, 1), "north", "office"): (1, 3, D("12.00"), 1), (None, "north", None): (1, 5, None, 0)}


def test_last_reported_values(spark, feeds):
    got = {r.TransactionID: tuple(r)[1:] for r in last_reported_sales(spark, feeds).collect()}
    assert got == {1000: (10, 5, D("2.90"), D("14.50"), D("10.00")), 1001: (11, 1, D("4.00"), D("4.00"), D("4.00")),
                   1002: (11, 2, D("4.00"), D("8.00"), D("8.00")), 1003: (99, 5, None, None, None),
                   1004: (11, 3, D("4.00"), D("12.00"), D("12.00"))}
