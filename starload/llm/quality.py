"""Quality rules with thresholds learnt from the corpus itself.

A fixed cutoff that suits English news rejects half of a German forum. Here a
mergeable quantile sketch is kept per language and source for each measure of
a text; its quantiles give every group its own limits, and the texts are
joined with the limits of their group.

* symbols per word and the share of repeated lines have an upper limit,
* the mean word length has a lower and an upper limit.

A limit lies at the group's median plus or minus ``SPREADS`` half-quartile
ranges and a fixed slack. The narrower of the two half ranges counts, so a
group may be up to nearly half junk before its limits give way. Groups with
fewer than ``min_group`` texts take the limits of their language, whose
sketches are merged from those of its sources, or else of the whole corpus.

Two fixed rules come first: a text of fewer than ``MIN_WORDS`` words, or one
with over ``MAX_REPEATED_PERCENT`` of its words in repeated eight-word
windows, is rejected (``base_failed``).

Defined results: a null or empty text has no words and is rejected; null
languages and sources form groups of their own; repeated rows are judged
alike; an empty table gives an empty result. Columns of the input that carry
the name of a measure are replaced in :func:`judged`; :func:`kept_documents`
returns exactly the input's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import WORD, let, written

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SPREADS = 6
#: Fixed slack added to each measure's limits.
SLACK = {"symbols_per_word": 0.2, "dup_line_share": 0.34, "mean_word_length": 0.8}
SKETCH_K = 400

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight consecutive words found at least
    twice in ``words``. Windows are compared by a 64-bit hash; only texts with
    a repeated hash pay for sorting theirs."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(s, lambda x, i: (
            ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")),
            lambda a: a["n"])

    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(words, lambda w: let(
        F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW))),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))))


def measured(docs: DataFrame, text: str = "text", repeats: bool = True) -> DataFrame:
    """``docs`` with the measures of each text; without ``repeats`` only those
    that the learnt limits need, which are cheap."""
    body = F.coalesce(F.col(text), F.lit(""))
    # Replacing a column that the text could be read from must come last.
    out = (docs.withColumn("__words", F.regexp_extract_all(body, F.lit(WORD), F.lit(0)))
           .withColumn("__lines", F.filter(F.split(body, "\n", -1), lambda x: x.rlike(WORD)))
           .withColumn("__symbols", F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long")))
    parts = {
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.col("__symbols"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__n_lines": F.size("__lines"),
    }
    if repeats:
        parts["n_repeat_words"] = repeated_words(F.col("__words")).cast("long")
    return out.withColumns(parts).drop("__words", "__lines", "__symbols")


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("__n_lines"), F.lit(1)).cast("double"),
        "mean_word_length": F.col("word_chars") / words,
    }


def learnt_limits(docs: DataFrame, text: str = "text", min_group: int = 50) -> DataFrame:
    """One row per language and source: ``__lang``, ``__source`` and, for each
    ratio, its lower and upper limit. Texts that are too short for the base
    rules don't shape the limits."""
    ratios = _ratios()
    sketches = (measured(docs.select(text, F.col("lang").alias("__lang"), F.col("source").alias("__source")), text,
                         repeats=False)
                .where(F.col("n_words") >= MIN_WORDS)
                .groupBy("__lang", "__source")
                .agg(F.count(F.lit(1)).alias("n"),
                     *[F.kll_sketch_agg_double(c, SKETCH_K).alias(r) for r, c in ratios.items()]))
    sketches = written(sketches, "quality-sketches")

    def merged(by: list[str], prefix: str) -> DataFrame:
        return (sketches.groupBy(*by).agg(F.sum("n").alias(f"{prefix}n"), *[
            F.kll_merge_agg_double(r).alias(f"{prefix}{r}") for r in ratios])
            .withColumnsRenamed({c: f"{prefix}key" for c in by}))

    by_lang, whole = merged(["__lang"], "lang_"), merged([], "all_")
    groups = (sketches.join(by_lang, F.col("__lang").eqNullSafe(F.col("lang_key")), "left")
              .join(F.broadcast(whole), F.lit(True), "left"))

    def chosen(r: str) -> Column:
        return (F.when(F.col("n") >= min_group, F.col(r)).when(F.col("lang_n") >= min_group, F.col(f"lang_{r}"))
                .otherwise(F.col(f"all_{r}")))

    def quantile(r: str, q: float) -> Column:
        return F.kll_sketch_get_quantile_double(chosen(r), F.lit(q))

    limits = groups.select("__lang", "__source", *[
        F.struct(quantile(r, 0.25).alias("low"), quantile(r, 0.5).alias("mid"), quantile(r, 0.75).alias("high")).alias(r)
        for r in ratios])

    def width(r: str) -> Column:
        return SPREADS * F.least(F.col(r)["mid"] - F.col(r)["low"], F.col(r)["high"] - F.col(r)["mid"]) + SLACK[r]

    return limits.select("__lang", "__source", *[
        c for r in ratios for c in ((F.col(r)["mid"] - width(r)).alias(f"{r}_min"),
                                    (F.col(r)["mid"] + width(r)).alias(f"{r}_max"))])


def judged(docs: DataFrame, text: str = "text", min_group: int = 50) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    The limits are written first: their real size then decides whether they
    are broadcast or, with very many sources, joined by a shuffle whose hot
    groups adaptive execution splits.
    """
    limits = written(learnt_limits(docs, text, min_group), "quality-limits")
    # In one column, so that documents may have columns named like a limit.
    limits = limits.select("__lang", "__source", F.struct("*").alias("__limits"))
    ratios, limit = _ratios(), F.col("__limits")
    within = ((ratios["symbols_per_word"] <= limit["symbols_per_word_max"])
              & (ratios["dup_line_share"] <= limit["dup_line_share_max"])
              & ratios["mean_word_length"].between(limit["mean_word_length_min"], limit["mean_word_length_max"]))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    rows = measured(docs.withColumns({"__l": F.col("lang"), "__s": F.col("source")}), text)
    return (rows.join(limits, F.col("__l").eqNullSafe(F.col("__lang")) & F.col("__s").eqNullSafe(F.col("__source")),
                      "left")
            .withColumns({"base_failed": failed, "kept": ~failed & F.coalesce(within, F.lit(False))})
            .drop("__l", "__s", "__n_lines", *limits.columns))


def kept_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with exactly their own columns."""
    own = docs.select(F.struct("*").alias("__own"), F.col(text).alias("__text"), "lang", "source")
    return judged(own, "__text").where("kept").select("__own.*")
