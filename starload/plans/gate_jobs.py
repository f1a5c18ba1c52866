"""Quality checks and gates over the warehouse after a run.

The state is the one the daily load leaves when bronze and silver run after
every run (``AsOf``), with gold as the copy that run's publish would write.
Gate jobs write the report they compute next to the state before returning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import quality
from starload.plans.asof import AsOf
from starload.plans.daily import BRONZE_TABLES, SCHEMAS, DailyLoad
from starload.sources.deliveries import LAST_RUN_DATE
from starload.sources.warehouse import Warehouse, run_key, scratch_dir

DEFAULT_RUN = str(LAST_RUN_DATE)


def _state(spark: SparkSession, data_dir: str, run_date: str) -> AsOf:
    return AsOf(spark, data_dir, run_date=run_date)


def _bronze(state: AsOf) -> dict[str, DataFrame]:
    return {t: state.bronze(t) for t in BRONZE_TABLES}


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _staged_gold(spark: SparkSession, data_dir: str, run_date: str) -> tuple[DailyLoad, AsOf]:
    """A scratch warehouse with the run's silver committed and its gold staged."""
    state = _state(spark, data_dir, run_date)
    load = DailyLoad(spark, data_dir, scratch_dir(spark, "gold_gate"), state.schedule)
    load.wh.commit("silver", run_key(state.run_ts), state.silver_folders())
    load.gold_stage(state.run_ts, state.run_date)
    return load, state


def check_not_empty(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    bronze = _bronze(_state(spark, data_dir, run_date))
    return _stack([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed"))
        for t, df in bronze.items()])


def check_key_not_null(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    state = _state(spark, data_dir, run_date)
    parts = [state.bronze(t).agg(F.count_if(F.col(k).isNull()).cast("long").alias("null_rows"))
             .select(F.lit("bronze").alias("layer"), F.lit(t).alias("table_name"), F.lit(k).alias("column_name"),
                     "null_rows") for t, k in quality.RAW_KEYS.items()]
    for t, (sk, _) in quality.DIM_KEYS.items():
        parts.append(getattr(state, t)().agg(F.count_if(F.col(sk).isNull()).cast("long").alias("null_rows")).select(
            F.lit("silver").alias("layer"), F.lit(t).alias("table_name"), F.lit(sk).alias("column_name"),
            "null_rows"))
    return _stack(parts).withColumn("passed", F.col("null_rows") == 0)


def check_ingested_at(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    bronze = _bronze(_state(spark, data_dir, run_date))
    stacked = _stack([df.where(F.col("ingested_at").isNull()).select(F.col(quality.RAW_KEYS[t]).alias("k"))
                      for t, df in bronze.items()])
    return stacked.agg(F.count(F.lit(1)).alias("null_rows")).withColumn("passed", F.col("null_rows") == 0)


def check_required_columns(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    silver = _state(spark, data_dir, run_date).silver()
    parts = []
    for layer, t in (("silver", "dim_customer"), ("silver", "dim_product"), ("silver", "dim_store"),
                     ("gold", "fact_sales")):
        parts.append(silver[t].agg(F.count_if(quality.any_null(quality.REQUIRED_COLUMNS[t])).cast("long")
                                   .alias("violations"))
                     .select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "violations"))
    return _stack(parts).withColumn("passed", F.col("violations") == 0)


def check_single_active(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    return quality.check_single_active(_state(spark, data_dir, run_date).dim_customer())


def check_scd2_continuity(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    return quality.check_scd2_continuity(_state(spark, data_dir, run_date).dim_customer())


def check_scd2_continuity_next(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    return quality.check_scd2_continuity_next(_state(spark, data_dir, run_date).dim_customer())


def check_expired_has_active(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    return quality.check_expired_has_active(_state(spark, data_dir, run_date).dim_customer())


def check_amount_matches(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    silver = _state(spark, data_dir, run_date).silver()
    return quality.check_amount_matches(silver["fact_sales"], silver["dim_product"])


def check_fk_nullable(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    silver = _state(spark, data_dir, run_date).silver()
    return quality.check_fk(silver["fact_sales"], silver, allow_null=True)


def check_fk_strict(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Orphan facts of gold, which this run's publish copies from silver."""
    gold = _state(spark, data_dir, run_date).silver()
    return quality.check_fk(gold["fact_sales"], gold, allow_null=False)


def check_positive_amount(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    fact = _state(spark, data_dir, run_date).fact_sales()
    violations = quality.check_positive_amount(fact)
    # Gold is this run's copy of silver: the same rows, reported for both layers.
    return _stack([violations.select(F.lit(layer).alias("layer"), "*") for layer in ("silver", "gold")])


def check_unique_sk(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    silver = _state(spark, data_dir, run_date).silver()
    return _stack([quality.check_unique(silver[t], sk).select(F.lit(t).alias("table_name"), "sk", "n_rows")
                   for t, (sk, _) in quality.DIM_KEYS.items()])


def check_counts_match(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Rows of each silver table and of the gold copy staged from it."""
    load, state = _staged_gold(spark, data_dir, run_date)
    rkey = run_key(state.run_ts)
    return quality.counts_match(load.silver_tables(rkey), load.gold_staged(rkey))


def check_active_counts_match(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Active customer versions in silver and in the gold copy staged from it."""
    load, state = _staged_gold(spark, data_dir, run_date)
    rkey = run_key(state.run_ts)
    return quality.active_counts_match(load.silver_tables(rkey), load.gold_staged(rkey))


def check_txn_date_range(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    state = _state(spark, data_dir, run_date)
    return quality.check_txn_date_range(state.fact_sales(), state.run_date)


# ---------------------------------------------------------------- gates

def _report(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["check"], r["table_name"], r["violations"], r["passed"]) for r in rows],
        "check string, table_name string, violations bigint, passed boolean")


def _gate(spark: SparkSession, state: AsOf, layer: str, report: DataFrame) -> DataFrame:
    """Collect a gate report over the (materialised) state after the run and
    keep it in a warehouse log of its own."""
    rows = [dict(r.asDict(), layer=layer) for r in report.collect()]
    Warehouse(spark, scratch_dir(spark, f"{layer}_gate"), SCHEMAS).keep_report(layer, run_key(state.run_ts), rows)
    return _report(spark, rows)


def bronze_gate(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """The bronze gate's nine report rows; the report is kept."""
    state = _state(spark, data_dir, run_date)
    return _gate(spark, state, "bronze", quality.bronze_report(_bronze(state)))


def silver_gate(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """The silver gate's seventeen report rows; the report is kept."""
    state = _state(spark, data_dir, run_date)
    return _gate(spark, state, "silver", quality.silver_report(state.silver()))


def gold_gate(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """The gold gate's eleven rows over this run's staged (unpublished) gold:
    silver is committed to a scratch warehouse, copied to new gold folders and
    gated; gold is published there only if the gate passes."""
    load, state = _staged_gold(spark, data_dir, run_date)
    rows = load.gold_gate(state.run_ts, state.run_date)
    if all(r["passed"] for r in rows):
        load.wh.publish("gold", run_key(state.run_ts))
    return _report(spark, rows)


def quality_gate_report(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                        layer: str = "silver") -> DataFrame:
    """One layer's report rows (check, table_name, violations, passed).

    The report is kept, and returned whether or not a check failed; a load that
    must stop runs with ``fail=True``, which raises naming the failed checks.
    """
    gate = {"bronze": bronze_gate, "silver": silver_gate, "gold": gold_gate}[layer]
    return gate(spark, data_dir, run_date)
