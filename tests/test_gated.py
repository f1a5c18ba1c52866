"""Closed-form states against the same load run by run. All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from feeds_fixture import stamp, write_feeds
from starload.plans.daily import DailyLoad
from starload.plans.gated import gated_state, gated_state_as_of
from starload.sources.deliveries import daily_schedule
from starload.sources.feeds import FEEDS

FIRST, LAST = dt.date(2024, 2, 1), dt.date(2024, 2, 6)


def day(prefix, n):
    return stamp(prefix, f"{n:02}022024")


@pytest.fixture(scope="module")
def feeds(spark):
    """Six days. Gold can be published on days 1, 4 and 5: on day 2 a store lacks its region and a sale its
    customer, on day 3 a sale is dated ahead, and on day 6 one comes without its key."""
    c, p, s, t = (lambda n, x=x: day(x, n) for x in ("customers_src", "products_src", "stores_src", "sales_transactions_src"))
    customers = [(1, "Ann", "a@b.c", "Oslo", "1 Elm", None, c(1)), (2, "Bo", "b@b.c", "Rome", "2 Elm", None, c(3)),
                 (1, "Ann", "a@b.c", "Lima", "1 Elm", None, c(5)), (3, "Cy", None, "Pune", "3 Elm", None, c(6))]
    products = [(10, "Pen", "Office", "2.50", p(1)), (11, "Ink", "Office", "4.00", p(3))]
    stores = [(100, "Main", "North", s(1)), (101, "Side", None, s(2)), (101, "Side", "West", s(3))]
    sales = [(1000, 1, 10, 100, 4, "2024-01-15", t(1)), (1001, 2, 11, 101, 1, "2024-02-01", t(2)),
             (1002, 1, 10, 100, 2, "2024-02-04", t(3)), (1003, 1, 10, 100, 3, "2024-02-04", t(5)),
             (None, 1, 10, 100, 1, "2024-02-05", t(6)), (1004, 9, 10, 100, 1, "2024-02-05", t(6)),
             (1005, 2, 10, 101, 6, "2024-02-05", t(6))]
    return write_feeds(spark, tempfile.mkdtemp(prefix="gated-"), customers, products, stores, sales)


def contents(tables):
    return {k: sorted(map(str, df.collect())) for k, df in tables.items()}


def test_gated_state_equals_the_replay(spark, feeds, tmp_dir):
    load = DailyLoad(spark, feeds, tmp_dir, daily_schedule(spark, feeds, FIRST, LAST))
    stops = [r.stopped_at for r in load.replay()]
    assert stops == [None, "silver", "gold", None, None, "bronze"]
    state = gated_state(spark, feeds)
    assert state.as_of == {"bronze": LAST, "silver": dt.date(2024, 2, 5), "gold": dt.date(2024, 2, 5)}
    assert contents({k: df for k, df in state.tables.items()}) == contents(
        {k: load.wh.read_published(*k) if k[0] == "gold" else load.wh.read(*k) for k in state.tables})
    early = {(r.layer, r.table_name): r for r in gated_state_as_of(spark, feeds, "2024-02-03", FEEDS).collect()}
    assert len(early) == 12 and early["gold", "fact_sales"].as_of == FIRST
    assert (early["gold", "fact_sales"].total_rows, str(early["silver", "fact_sales"].total_amount)) == (1, "19.00")
