import datetime as dt
from decimal import Decimal

from starload.operators import quality
from starload.plans.daily import measures
from starload.sources.warehouse import Warehouse

OPEN = dt.date(9999, 12, 31)
DIM = ("CustomerSK bigint, CustomerID int, CustomerName string, Email string, City string, Address string, "
       "StartDate date, EndDate date, IsActive int")
FACT = ("SalesSK bigint, TransactionID int, CustomerSK bigint, ProductSK bigint, StoreSK bigint, Quantity int, "
        "Amount decimal(10,2), TxnDate date")


def day_two(spark, extra=(), drop=()):
    rows = [
        (1, 1, "Ada Lane", "ada@example.com", "Oslo", "1 Elm", dt.date(2024, 2, 1), dt.date(2024, 2, 29), 0),
        (2, 2, "Bo Kim", "bo@example.com", "Lima", "2 Oak", dt.date(2024, 2, 1), OPEN, 1),
        (3, 1, "Ada Lane", "ada@example.com", "Bergen", "1 Elm", dt.date(2024, 3, 1), OPEN, 1),
        (4, 3, "Cy Roe", "cy@example.com", "Pune", "3 Ash", dt.date(2024, 3, 1), OPEN, 1),
    ]
    return spark.createDataFrame([r for r in rows if r[0] not in drop] + list(extra), DIM)


def test_single_active(spark):
    bad = day_two(spark, drop=(1,), extra=[(1, 1, "Ada", "a", "Oslo", "1 Elm", dt.date(2024, 2, 1), OPEN, 1)])
    assert quality.check_single_active(bad).count() == 1
    assert quality.check_single_active(day_two(spark)).count() == 0


def test_continuity(spark):
    bad = day_two(spark, drop=(1,), extra=[(1, 1, "Ada", "a", "Oslo", "1 Elm", dt.date(2024, 2, 1),
                                            dt.date(2024, 2, 28), 0)])
    assert quality.check_scd2_continuity(bad).count() == 1
    assert quality.check_scd2_continuity_next(bad).count() == 1
    assert quality.check_scd2_continuity(day_two(spark)).count() == 0


def test_expired_has_active_uses_not_in_semantics(spark):
    assert quality.check_expired_has_active(day_two(spark, drop=(3,))).count() == 1
    # A NULL among the active keys makes NOT IN unknown for every expired row.
    with_null = day_two(spark, drop=(3,), extra=[(9, None, "X", "x", "C", "A", dt.date(2024, 3, 1), OPEN, 1)])
    assert quality.check_expired_has_active(with_null).count() == 0
    # With no active rows at all, every expired row is returned, a NULL key included.
    only_expired = spark.createDataFrame(
        [(1, 1, "A", "a", "C", "A", dt.date(2024, 2, 1), dt.date(2024, 2, 2), 0),
         (2, None, "B", "b", "C", "A", dt.date(2024, 2, 1), dt.date(2024, 2, 2), 0)], DIM)
    assert quality.check_expired_has_active(only_expired).count() == 2


def facts(spark, amounts, keys=((3, 1, 1), (4, 1, 1)), dates=(dt.date(2024, 1, 15), dt.date(2024, 2, 29))):
    rows = [(i + 1, 1000 + i, *keys[i], q, a, dates[i]) for i, (q, a) in enumerate(amounts)]
    return spark.createDataFrame(rows, FACT)


def test_amount_tolerance_and_positive(spark):
    product = spark.createDataFrame([(1, 10, "Pen", "Office", Decimal("2.50"), dt.date(2024, 3, 1))],
                                    "ProductSK bigint, ProductID int, ProductName string, Category string, "
                                    "UnitPrice decimal(10,2), EffectiveDate date")
    bad = facts(spark, [(4, Decimal("10.02")), (2, None)])
    assert quality.check_amount_matches(bad, product).count() == 1
    near = facts(spark, [(4, Decimal("10.01")), (2, None)])
    assert quality.check_amount_matches(near, product).count() == 0
    assert quality.check_positive_amount(facts(spark, [(4, Decimal("0")), (2, None)])).count() == 2
    assert quality.check_positive_amount(facts(spark, [(4, Decimal("0.01")), (2, Decimal("1"))])).count() == 0


def test_foreign_keys(spark):
    dims = {"dim_customer": day_two(spark),
            "dim_product": spark.createDataFrame([(1,)], "ProductSK bigint"),
            "dim_store": spark.createDataFrame([(1,)], "StoreSK bigint")}
    f = facts(spark, [(4, Decimal("10")), (2, Decimal("5"))], keys=((99, 1, 1), (None, 1, 1)))
    assert quality.check_fk(f, dims, allow_null=True).count() == 1
    assert quality.check_fk(f, dims, allow_null=False).count() == 2
    expired_sk = facts(spark, [(4, Decimal("10")), (2, Decimal("5"))], keys=((1, 1, 1), (4, 1, 1)))
    assert quality.check_fk(expired_sk, dims, allow_null=False).count() == 0


def test_facts_meet_a_dimension_only_if_a_key_is_unknown(spark):
    dims = {t: spark.createDataFrame([(1,)], f"{sk} bigint") for t, (sk, _) in quality.DIM_KEYS.items()}
    joins = lambda keys: quality.check_fk(facts(spark, [(4, Decimal("10")), (2, Decimal("5"))], keys=keys), dims, allow_null=False)._jdf.queryExecution(
        ).optimizedPlan().toString().count("Join LeftSemi")
    assert joins(((1, 1, 1), (None, 1, 1))) == 0
    assert joins(((99, 1, 1), (None, 1, 1))) == 1


def test_txn_date_range_bounds(spark):
    run = dt.date(2024, 3, 1)
    bad = facts(spark, [(1, Decimal("1")), (1, Decimal("1"))], dates=(dt.date(2019, 12, 31), dt.date(2024, 3, 2)))
    assert quality.check_txn_date_range(bad, run).count() == 2
    edge = facts(spark, [(1, Decimal("1")), (1, Decimal("1"))], dates=(dt.date(2020, 1, 1), run))
    assert quality.check_txn_date_range(edge, run).count() == 0


def test_unique_sk_counts_keys_not_rows(spark):
    extra = [(2, 5, "A", "a", "C", "A", dt.date(2024, 3, 1), OPEN, 1)] * 2
    assert quality.check_unique(day_two(spark, extra=extra), "CustomerSK").count() == 1


def silver_tables(spark, sales=((4, Decimal("10.00")), (2, Decimal("5.00"))), **kw):
    return {"dim_customer": day_two(spark),
            "dim_product": spark.createDataFrame([(1, 10, "Pen", "Office", Decimal("2.50"), None)],
                                                 "ProductSK bigint, ProductID int, ProductName string, "
                                                 "Category string, UnitPrice decimal(10,2), EffectiveDate date"),
            "dim_store": spark.createDataFrame([(1, 100, "Main", "South")],
                                               "StoreSK bigint, StoreID int, StoreName string, Region string"),
            "fact_sales": facts(spark, sales, **kw)}


def failed(report):
    return {(r["check"], r.table_name): r.violations for r in report.collect() if not r.passed}


def test_gate_reports_have_fixed_rows(spark):
    silver = silver_tables(spark)
    silver_rows = quality.silver_report(silver).collect()
    assert len(silver_rows) == 17 and all(r.passed for r in silver_rows)
    gold_rows = quality.gold_report(silver, silver, dt.date(2024, 3, 1)).collect()
    assert len(gold_rows) == 11 and all(r.passed for r in gold_rows)


def test_silver_gate_names_each_broken_rule(spark):
    silver = silver_tables(spark, sales=((4, Decimal("0.00")), (2, Decimal("5.00"))), keys=((77, 1, 1), (4, 1, 8)))
    silver["dim_store"] = spark.createDataFrame(
        [(None, 100, "Main", "South"), (1, 101, "Side", None), (1, 102, None, None)], silver["dim_store"].schema)
    assert failed(quality.silver_report(silver)) == {
        ("key_not_null", "dim_store"): 1, ("required_columns", "dim_store"): 2, ("unique_sk", "dim_store"): 1,
        ("amount_matches", "fact_sales"): 1, ("positive_amount", "fact_sales"): 1,
        ("fk_resolves", "dim_customer"): 1, ("fk_resolves", "dim_store"): 1}


def test_gold_gate_finds_rows_missing_from_the_copy(spark):
    silver = silver_tables(spark)
    gold = silver | {"dim_customer": day_two(spark, drop=(2,)),  # an active customer got lost
                     "fact_sales": facts(spark, [(4, None)], keys=((None, 1, 1),), dates=(dt.date(2024, 3, 2),))}
    assert failed(quality.gold_report(silver, gold, dt.date(2024, 3, 1))) == {
        ("counts_match", "dim_customer"): 1, ("counts_match", "fact_sales"): 1, ("active_counts_match", "dim_customer"): 1,
        ("required_columns", "fact_sales"): 1, ("positive_amount", "fact_sales"): 1, ("txn_date_range", "fact_sales"): 1,
        ("no_orphans", "dim_customer"): 1}
    counts = {r.table_name: (r.silver_rows, r.gold_rows) for r in quality.counts_match(silver, gold).collect()}
    assert counts == {"dim_customer": (4, 3), "dim_product": (1, 1), "dim_store": (1, 1), "fact_sales": (2, 1)}
    assert quality.active_counts_match(silver, gold).first()[:2] == (3, 2)


def bronze_tables(spark):
    """Per table the rows of three runs: two without a load time, two without a key, and a table without rows."""
    now = dt.datetime(2024, 3, 1, 6)
    rows = {"raw_customers": [[(1, now)], [(2, None)], []], "raw_products": [[(None, now)], [(None, None)], [(3, now)]],
            "raw_stores": [[], [], []], "raw_sales": [[(1, now), (1, now)], [], [(2, now)]]}
    return {t: [spark.createDataFrame(part, f"{quality.RAW_KEYS[t]} int, ingested_at timestamp") for part in parts]
            for t, parts in rows.items()}


BROKEN_BRONZE = {("not_empty", "raw_stores"): 1, ("key_not_null", "raw_products"): 2, ("ingested_at_not_null", "bronze"): 2}


def test_bronze_gate_names_each_broken_rule(spark):
    report = quality.bronze_report({t: a.union(b).union(c) for t, (a, b, c) in bronze_tables(spark).items()})
    assert report.count() == 9 and failed(report) == BROKEN_BRONZE


def test_counts_taken_while_writing_replace_the_scan(spark, tmp_dir):
    parts = bronze_tables(spark)
    wh = Warehouse(spark, tmp_dir, {"bronze": {t: p[0].schema for t, p in parts.items()}})
    for run in range(3):
        wh.stage("bronze", f"r{run}", {t: (p[run], "increment") for t, p in parts.items()}, measures(quality.bronze_rules()))
    wh.stage("bronze", "r2", {t: (p[2], "increment") for t, p in parts.items()}, measures(quality.bronze_rules()))  # repeated
    reopened = Warehouse(spark, tmp_dir, wh.schemas)
    measured = {t: reopened.measured("bronze", t, "r2") for t in parts}
    assert measured["raw_products"] == {"n_rows": 3, "key_not_null": 2, "ingested_at_not_null": 1}
    # The tables themselves are not read: here they would pass.
    unread = {t: spark.createDataFrame([(1, dt.datetime(2024, 3, 1))], p[0].schema) for t, p in parts.items()}
    report = quality.bronze_report(unread, measured)
    assert report.count() == 9 and failed(report) == BROKEN_BRONZE
    # A part written without counts sends the gate back to the table.
    wh.stage("bronze", "r3", {"raw_sales": (parts["raw_sales"][0], "increment")})
    assert wh.measured("bronze", "raw_sales", "r3") is None and wh.measured("bronze", "raw_sales", "r2")["n_rows"] == 3
