"""Allow or block web addresses: rules first, a learnt judgement for the rest.

Hand-written rules name a host with all its subdomains and the start of a path;
the longest that fits decides. Addresses without a rule are judged by logistic
regression on hashed character n-grams of host and path, trained on a small
table of labelled addresses. Only DataFrame operations and Spark's own
estimator run.

The rules are a short list written by people and become one expression. A
labelled table may be any size; training uses at most ``TRAIN_ROWS`` of its
rows, those with the smallest hash of the address.

Defined results: the host runs from the first ``://`` to ``/``, ``?``, ``#`` or
the end, A-Z in lower case; a null address or one without ``://`` has an empty
host and path, fits no rule, and is judged like any other. If the labelled
addresses all agree, or there are none, that label (or else allow) holds for
all without a rule.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import written

#: (verdict, host, path)
Rule = tuple[str, str, str]

GRAM = 4
FEATURES = 1 << 14
TRAIN_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, rest, 1), UPPER, LOWER), F.regexp_extract(url, rest, 2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, at, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with its part."""
    def of(text: Column, mark: str) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - GRAM + 1, F.lit(1))),
                           lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(GRAM))))
    return F.concat(of(host, "h"), of(path, "p"))


def _features(df: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="__grams", outputCol="__features")
    return hashing.transform(df.withColumn("__grams", grams(F.col("__host"), F.col("__path"))))


def trained(labelled: DataFrame):
    """A model from ``url`` and ``blocked`` (boolean), or the one label there is."""
    host, path = host_and_path(F.col("url"))
    rows = (labelled.where("blocked is not null").select(host.alias("__host"), path.alias("__path"),
                                                         F.col("blocked").cast("double").alias("label"),
                                                         F.xxhash64("url").alias("h"))
            .orderBy("h", "label").limit(TRAIN_ROWS))
    rows = written(_features(written(rows, "url-filter")).select("label", "__features"), "url-filter")
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return bool(low)
    return LogisticRegression(featuresCol="__features", labelCol="label", predictionCol="__blocked", rawPredictionCol="__raw",
                              probabilityCol="__probability", regParam=1e-3, maxIter=50).fit(rows)


def filtered(pages: DataFrame, labelled: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (like ``example.org/de/``) and
    ``verdict``, replacing columns of those names."""
    model = trained(labelled)
    host, path = host_and_path(F.col(url))
    rows = pages.withColumns({"__host": host, "__path": path})
    rows = rows.withColumn("__rule", fitting_rule(F.col("__host"), F.col("__path"), rules))
    if isinstance(model, bool):
        rows = rows.withColumn("__blocked", F.lit(float(model)))
    else:
        rows = model.transform(_features(rows))
    judged = F.when(F.col("__blocked") > 0.5, "block").otherwise("allow")
    return rows.withColumns({"host": F.col("__host"), "path": F.col("__path"), "rule": F.col("__rule.rule"),
                             "verdict": F.coalesce("__rule.verdict", judged)}).select(
        *pages.columns, *[c for c in ("host", "path", "rule", "verdict") if c not in pages.columns])
