"""Lineage, withdrawal of deliveries and the change feed. All rows are made up for the tests."""

import datetime as dt

import pytest

from feeds_fixture import stamp, write_feeds
from starload.operators.dimensions import SILVER_TABLES
from starload.plans.change_feed import ChangeFeedLoad, gold_change_feed
from starload.sources.deliveries import daily_schedule
from starload.sources.feeds import FEEDS

C, P, S, T = (lambda n, x=x: stamp(x, f"{n:02}022024") for x in (
    "customers_src", "products_src", "stores_src", "sales_transactions_src"))


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Four days. On the second, customer 1 moves away and is back on the fourth, and a product, a store
    and two sales come, of which the third day repeats one sale with another quantity."""
    return write_feeds(
        spark, str(tmp_path_factory.mktemp("corrections")),
        [(1, "Ann", "a@b.c", "Oslo", "1 Elm", None, C(1)), (1, "Ann", "a@b.c", "Lima", "1 Elm", None, C(2)),
         (None, "No One", None, None, None, None, C(2)), (2, "Bo", "b@b.c", "Rome", "2 Elm", None, C(3)),
         (1, "Ann", "a@b.c", "Oslo", "1 Elm", None, C(4))],
        [(10, "Pen", "Office", "2.50", P(1)), (11, "Ink", "Office", "4.00", P(2)), (11, "Ink", "Office", "5.00", P(3))],
        [(100, "Main", "North", S(1)), (101, "Side", "West", S(2)), (100, "Main", "South", S(3))],
        [(1000, 1, 10, 100, 4, "2024-01-15", T(1)), (1001, 1, 11, 101, 1, "2024-02-01", T(2)),
         (1001, 1, 11, 101, 1, "2024-02-01", T(2)), (1002, 2, 11, 100, 2, "2024-02-01", T(2)),
         (1002, 2, 11, 100, 3, "2024-02-01", T(3)), (1003, 9, 99, 101, 1, "2024-02-02", T(3))])


def test_change_feed_equals_that_of_the_load(spark, tmp_dir):
    """Gold is published on days 1, 2, 4 and 5; day 3 brings a sale of an unknown customer, who comes on day 4.
    Customer 1 moves on day 2 and customer 2 on day 4."""
    feeds = write_feeds(
        spark, f"{tmp_dir}/feeds",
        [(1, "Ann", "a@b.c", "Oslo", "1 Elm", None, C(1)), (2, "Bo", "b@b.c", "Rome", "2 Elm", None, C(1)),
         (1, "Ann", "a@b.c", "Lima", "1 Elm", None, C(2)), (2, "Bo", "b@b.c", "Bonn", "2 Elm", None, C(3)),
         (3, "Cy", "c@b.c", "Pune", "3 Elm", None, C(4))],
        [(10, "Pen", "Office", "2.50", P(1))], [(100, "Main", "North", S(1))],
        [(1000, 1, 10, 100, 4, "2024-01-15", T(1)), (1001, 2, 10, 100, 1, "2024-01-31", T(1)),
         (1002, 3, 10, 100, 2, "2024-02-02", T(3)), (1003, 2, 10, 100, 3, "2024-02-02", T(3)), (1004, 1, 10, 100, 3, "2024-02-04", T(5))])
    load = ChangeFeedLoad(spark, feeds, f"{tmp_dir}/run", daily_schedule(spark, feeds, dt.date(2024, 2, 1), dt.date(2024, 2, 5)))
    assert [r.stopped_at for r in load.replay()] == [None, None, "gold", None, None]
    got = gold_change_feed(spark, feeds, FEEDS, f"{tmp_dir}/derived").collect()
    assert sorted((r.published_on.day, r.change, r.TransactionID, r.CustomerSK) for r in got) == [
        (1, "insert", 1000, 1), (1, "insert", 1001, 2), (2, "update", 1000, 3), (4, "insert", 1002, 5), (4, "insert", 1003, 4),
        (4, "update", 1001, 4), (5, "insert", 1004, 3)]
    derived = ChangeFeedLoad(spark, feeds, f"{tmp_dir}/derived", load.schedule)
    for table in SILVER_TABLES:
        assert sorted(map(str, derived.changes(table).collect())) == sorted(map(str, load.changes(table).collect()))
