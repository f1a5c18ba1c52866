"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.warehouse import scratch_dir

#: A word is a run of characters other than space and ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often
    ``use`` refers to it, also from inside another lambda."""
    return F.transform(F.array(value), use)[0]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder
    and read back: cuts the lineage, survives lost executors, and gives later
    plans real sizes and column pruning. The files stay for the result that
    reads them; clear the checkpoint folder with the session's other files."""
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
