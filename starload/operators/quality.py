"""Data-quality checks and the gate that reduces them to a report.

Each ``check_*`` function returns its violations as a DataFrame (the rows,
groups or pairs that break the rule), or a one-row count for count checks. A
gate turns a layer's checks into report rows (check, table_name, violations,
passed) with one Spark job: every check is a one-row aggregate and the rows
are stacked with ``unionByName``. Only the report reaches the driver.

Checks that look at single rows are counted together, in one pass over each
table. The daily load counts them while it writes the table, and its gates then
take those counts instead of reading the table again.

A predicate that evaluates to NULL is no violation; the checks spell out
``IS NULL`` where NULL must fail.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARLIEST_TXN_DATE = dt.date(2020, 1, 1)
# Columns that must be filled, per table, as the gates check them.
REQUIRED_COLUMNS = {
    "dim_customer": ("CustomerID", "CustomerName", "Email", "City", "Address", "StartDate", "EndDate", "IsActive"),
    "dim_product": ("ProductID", "ProductName", "Category", "UnitPrice"),
    "dim_store": ("StoreID", "StoreName", "Region"),
    "fact_sales": ("CustomerSK", "ProductSK", "StoreSK"),
}
DIM_KEYS = {"dim_customer": ("CustomerSK", "CustomerID"), "dim_product": ("ProductSK", "ProductID"),
            "dim_store": ("StoreSK", "StoreID")}
RAW_KEYS = {"raw_customers": "CustomerID", "raw_products": "ProductID", "raw_stores": "StoreID", "raw_sales": "TransactionID"}
FACT_FKS = (("CustomerSK", "dim_customer"), ("ProductSK", "dim_product"), ("StoreSK", "dim_store"))


class GateFailed(RuntimeError):
    """A quality gate found violations; the message names the failed checks."""


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


# ---------------------------------------------------------------- row checks

def check_required_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with any listed column NULL (counted once per row)."""
    return df.where(any_null(cols))


def check_single_active(dim: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Keys (NULLs one group) with more than one active version."""
    return (dim.where(F.col("IsActive") == 1).groupBy(key).agg(F.count(F.lit(1)).alias("n_active"))
            .where(F.col("n_active") > 1))


def check_scd2_continuity(dim: DataFrame, key: str = "CustomerID", sk: str = "CustomerSK") -> DataFrame:
    """Pairs of an expired and an active version of one key where the expired
    one does not end the day before the active one starts."""
    e = dim.where((F.col("IsActive") == 0) & F.col(key).isNotNull()).select(
        key, F.col(sk).alias("expired_sk"), F.col("EndDate").alias("expired_end"))
    a = dim.where((F.col("IsActive") == 1) & F.col(key).isNotNull()).select(
        key, F.col(sk).alias("active_sk"), F.col("StartDate").alias("active_start"))
    return (e.join(a, key)
            .where(F.col("expired_end") != F.date_sub("active_start", 1))
            .select(key, "expired_sk", "active_sk", "expired_end", "active_start"))


def check_scd2_continuity_next(dim: DataFrame, key: str = "CustomerID", sk: str = "CustomerSK") -> DataFrame:
    """Expired versions that do not end the day before the key's next version
    (by StartDate, then SK) starts."""
    w = Window.partitionBy(key).orderBy("StartDate", sk)
    ordered = dim.where(F.col(key).isNotNull()).select(
        key, F.col(sk).alias("expired_sk"), "IsActive", F.col("EndDate").alias("expired_end"),
        F.lead(sk).over(w).alias("next_sk"), F.lead("StartDate").over(w).alias("next_start"))
    return (ordered.where((F.col("IsActive") == 0) & F.col("next_sk").isNotNull()
                          & (F.col("expired_end") != F.date_sub("next_start", 1)))
            .select(key, "expired_sk", "next_sk", "expired_end", "next_start"))


def check_expired_has_active(dim: DataFrame, key: str = "CustomerID", sk: str = "CustomerSK") -> DataFrame:
    """Expired rows whose key is NOT IN the keys of active rows, with SQL's
    three-valued logic: a NULL among the active keys returns nothing, and a
    NULL expired key is returned only when there are no active rows.

    Written as an anti join plus explicit NULL guards rather than SQL
    ``NOT IN``, which Spark plans as a broadcast null-aware anti join whose
    build side grows with the dimension.
    """
    active = dim.where(F.col("IsActive") == 1).select(F.col(key).alias("_k"))
    # Two scalars about the active keys decide the NULL cases.
    stats = active.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_k").isNull()).alias("nulls")).first()
    if stats["nulls"] > 0:
        return dim.where(F.lit(False)).select(sk, key)
    expired = dim.where(F.col("IsActive") == 0).select(sk, key)
    if stats["n"] == 0:
        return expired
    return expired.where(F.col(key).isNotNull()).join(active, F.col(key) == F.col("_k"), "left_anti")


def check_amount_matches(fact: DataFrame, dim_product: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Facts whose non-NULL Amount is more than ``tolerance`` away from
    Quantity x UnitPrice of their product, in exact decimals."""
    expected = (F.col("Quantity") * F.col("UnitPrice")).cast("decimal(21,4)")
    return (fact.join(dim_product.select("ProductSK", "UnitPrice"), "ProductSK")
            .where(F.col("Amount").isNotNull()
                   & (F.abs(F.col("Amount") - expected) > F.lit(tolerance).cast("decimal(4,2)")))
            .select("SalesSK", "TransactionID", "Amount", expected.alias("expected")))


def check_fk(fact: DataFrame, dims: Mapping[str, DataFrame], allow_null: bool) -> DataFrame:
    """Facts whose foreign key is absent from its dimension (any version);
    with ``allow_null=False`` a NULL key is an orphan too.
    Rows: fk_column, SalesSK, value.

    Only the distinct keys meet the dimension. The facts themselves are joined
    if some key is unknown, which a sound load never leaves."""
    out = None
    for fk, dim_name in FACT_FKS:
        sk = DIM_KEYS[dim_name][0]
        present = dims[dim_name].select(F.col(sk).alias(fk)).where(F.col(fk).isNotNull())
        rows = fact.select("SalesSK", fk)
        unknown = fact.select(fk).where(F.col(fk).isNotNull()).distinct().join(present, fk, "left_anti")
        orphans = rows.where(F.lit(False) if allow_null else F.col(fk).isNull())
        if not unknown.isEmpty():
            orphans = orphans.unionByName(rows.join(unknown, fk, "left_semi").select("SalesSK", fk))
        part = orphans.select(F.lit(fk).alias("fk_column"), "SalesSK", F.col(fk).cast("long").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def no_positive_amount() -> Column:
    return F.col("Amount").isNull() | (F.col("Amount") <= 0)


def check_positive_amount(fact: DataFrame) -> DataFrame:
    return fact.where(no_positive_amount()).select("SalesSK", "TransactionID", "Amount")


def date_out_of_range(run_date: dt.date, earliest: dt.date = EARLIEST_TXN_DATE) -> Column:
    d = F.col("TxnDate")
    return d.isNull() | (d < F.lit(earliest)) | (d > F.lit(run_date))


def check_txn_date_range(fact: DataFrame, run_date: dt.date, earliest: dt.date = EARLIEST_TXN_DATE) -> DataFrame:
    return fact.where(date_out_of_range(run_date, earliest)).select("SalesSK", "TransactionID", "TxnDate")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Values (NULLs one group) held by more than one row: sk, n_rows."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
            .select(F.col(col).alias("sk"), "n_rows"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
            .select(F.col(key).alias("key_value"), "n_rows"))


# ---------------------------------------------------------------- row-level checks

def bronze_rules() -> dict[str, dict[str, Column]]:
    """Per bronze table the checks of single rows: name and when a row fails."""
    return {t: {"key_not_null": F.col(key).isNull(), "ingested_at_not_null": F.col("ingested_at").isNull()}
            for t, key in RAW_KEYS.items()}


def silver_rules() -> dict[str, dict[str, Column]]:
    """The same for silver."""
    dims = {t: {"key_not_null": F.col(sk).isNull(), "required_columns": any_null(REQUIRED_COLUMNS[t])}
            for t, (sk, _) in DIM_KEYS.items()}
    return dims | {"fact_sales": {"positive_amount": no_positive_amount()}}


def gold_rules(run_date: dt.date) -> dict[str, dict[str, Column]]:
    """The same for gold as published on ``run_date``."""
    return {"fact_sales": {"required_columns": any_null(REQUIRED_COLUMNS["fact_sales"]),
                           "positive_amount": no_positive_amount(), "txn_date_range": date_out_of_range(run_date)}}


def tally(rules: Mapping[str, Column]) -> list[Column]:
    """Aggregates over one table: ``n_rows``, and under each check's name the rows that fail it."""
    return [F.count(F.lit(1)).alias("n_rows"), *[F.count_if(fails).alias(check) for check, fails in rules.items()]]


def _counted(tables: Mapping[str, DataFrame], rules: Mapping[str, Mapping[str, Column]],
             measured: Mapping[str, Mapping[str, int] | None]) -> list[DataFrame]:
    """Report rows of the row-level checks, from counts known already or else from one pass over the table."""
    out, known = [], []
    for t, checks in rules.items():
        names = {check: check for check in checks} | ({"not_empty": "if(n_rows = 0, 1L, 0L)"} if t in RAW_KEYS else {})
        counts = measured.get(t)
        if counts is None:
            rows = ", ".join(f"struct('{check}' AS check, '{t}' AS table_name, {n} AS violations)" for check, n in names.items())
            out.append(tables[t].agg(*tally(checks)).selectExpr(f"inline(array({rows}))"))
        else:
            known += [(check, t, int(counts["n_rows"] == 0) if check == "not_empty" else counts[check]) for check in names]
    if known:
        values = ", ".join(f"('{check}', '{t}', {n}L)" for check, t, n in known)
        spark = next(iter(tables.values())).sparkSession
        out.append(spark.sql(f"SELECT * FROM VALUES {values} AS counted(check, table_name, violations)"))
    return out


# ---------------------------------------------------------------- report rows

def _row(check: str, table: str, violations: DataFrame) -> DataFrame:
    """One report row: the number of rows of a violations DataFrame."""
    return violations.selectExpr(f"'{check}' AS check", f"'{table}' AS table_name", "count(1) AS violations")


def _stack(rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.selectExpr("*", "violations = 0 AS passed")


def bronze_report(bronze: Mapping[str, DataFrame], measured: Mapping[str, Mapping[str, int] | None] = {}) -> DataFrame:
    """The bronze gate's nine rows. ``measured`` holds :func:`tally` by table, where they are known."""
    # Missing load times are reported for all tables together.
    table = F.when(F.col("check") == "ingested_at_not_null", "bronze").otherwise(F.col("table_name"))
    rows = _stack(_counted(bronze, bronze_rules(), measured)).groupBy("check", table.alias("table_name"))
    return _stack([rows.agg(F.sum("violations").alias("violations"))])


def silver_report(silver: Mapping[str, DataFrame],
                  continuity: Callable[[DataFrame], DataFrame] = check_scd2_continuity,
                  measured: Mapping[str, Mapping[str, int] | None] = {}) -> DataFrame:
    """The silver gate's seventeen rows. ``continuity`` is the check of customer
    versions to use; ``measured`` holds :func:`tally` by table, where they are known."""
    rows = _counted(silver, silver_rules(), measured)
    for t, (sk, _) in DIM_KEYS.items():
        rows.append(_row("unique_sk", t, check_unique(silver[t], sk)))
    dim = silver["dim_customer"]
    rows.append(_row("single_active", "dim_customer", check_single_active(dim)))
    rows.append(_row("scd2_continuity", "dim_customer", continuity(dim)))
    rows.append(_row("expired_has_active", "dim_customer", check_expired_has_active(dim)))
    fact = silver["fact_sales"]
    rows.append(_row("amount_matches", "fact_sales", check_amount_matches(fact, silver["dim_product"])))
    fk = check_fk(fact, silver, allow_null=True)
    for fk_col, dim_name in FACT_FKS:
        rows.append(_row("fk_resolves", dim_name, fk.where(F.col("fk_column") == fk_col)))
    return _stack(rows)


def side_by_side(counts: Mapping[str, Mapping[str, DataFrame]], value: str) -> DataFrame:
    """Stack one-row counts tagged (table_name, side) and spread the sides into
    columns ``<side>_<value>``: two uncorrelated counts in one row, no join."""
    parts = []
    for table, sides in counts.items():
        for side, df in sides.items():
            parts.append(df.select(F.lit(table).alias("table_name"), F.lit(side).alias("side"),
                                   F.col(value).cast("long").alias(value)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    sides = list(next(iter(counts.values())))
    return stacked.groupBy("table_name").agg(
        *[F.max(F.when(F.col("side") == s, F.col(value))).alias(f"{s}_{value}") for s in sides])


def counts_match(silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: silver_rows, gold_rows, passed."""
    tables = ("dim_customer", "dim_product", "dim_store", "fact_sales")
    counts = {t: {"silver": silver[t].agg(F.count(F.lit(1)).alias("rows")),
                  "gold": gold[t].agg(F.count(F.lit(1)).alias("rows"))} for t in tables}
    return side_by_side(counts, "rows").select(
        "table_name", "silver_rows", "gold_rows", (F.col("silver_rows") == F.col("gold_rows")).alias("passed"))


def active_counts_match(silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame]) -> DataFrame:
    """silver_active, gold_active (IsActive = 1 rows of dim_customer), passed."""
    active = lambda df: df.agg(F.count_if(F.col("IsActive") == 1).alias("active"))
    counts = {"dim_customer": {"silver": active(silver["dim_customer"]), "gold": active(gold["dim_customer"])}}
    return side_by_side(counts, "active").select(
        "silver_active", "gold_active", (F.col("silver_active") == F.col("gold_active")).alias("passed"))


def gold_report(silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame], run_date: dt.date,
                measured: Mapping[str, Mapping[str, int] | None] = {}) -> DataFrame:
    """The gold gate's eleven rows. ``measured`` holds :func:`tally` by gold table, where they are known."""
    rows = [counts_match(silver, gold).select(F.lit("counts_match").alias("check"), "table_name",
                                              F.when(F.col("passed"), 0).otherwise(1).cast("long").alias("violations"))]
    rows += _counted(gold, gold_rules(run_date), measured)
    rows.append(active_counts_match(silver, gold).select(
        F.lit("active_counts_match").alias("check"), F.lit("dim_customer").alias("table_name"),
        F.when(F.col("passed"), 0).otherwise(1).cast("long").alias("violations")))
    fk = check_fk(gold["fact_sales"], gold, allow_null=False)
    for fk_col, dim_name in FACT_FKS:
        rows.append(_row("no_orphans", dim_name, fk.where(F.col("fk_column") == fk_col)))
    return _stack(rows)


def enforce(report_rows: list, layer: str) -> None:
    """Raise :class:`GateFailed` naming every failed check of a collected report."""
    failed = [f"{r['check']}({r['table_name']})" for r in report_rows if not r["passed"]]
    if failed:
        raise GateFailed(f"{layer} gate failed: " + ", ".join(failed))
