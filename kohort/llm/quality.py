"""Quality rules: text statistics and robust multivariate outliers per language and source.

Each document becomes a short vector of transformed statistics.  For every
language and source the minimum-covariance-determinant estimate, the mean and
covariance of the most central share of the documents, comes from repeated
concentration steps: distances from the current estimate, a quantile of them per
group, new moments of the documents within it.  Documents far from their group's
estimate by Mahalanobis distance are rejected.  Only built-in functions are used.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kohort.llm.tables import keyed, spread_join, written

SPACES = " \\t-\\r"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.30
CENTRAL = 0.75
STEPS = 4
LEAST_GROUP = 100
#: Standard deviations that every statistic has at least: constant columns must not reject small deviations.
FLOORS = {"log_word_length": 0.04, "symbol_rate": 0.05, "dup_line_share": 0.12, "repeat_share": 0.08}
#: Makes the covariance of the central 75 percent consistent for four normal variables.
CONSISTENCY = 1.5
FURTHEST = 30.0


def bound(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body`` any number of times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int) -> Column:
    """Words inside windows of ``window`` words that occur at least twice."""
    digests, size = F.transform(words, lambda w: F.xxhash64(w)), 1
    part = lambda a, start, less: F.slice(a, start, F.greatest(F.size(a) - less, F.lit(0)))
    longer = lambda n: lambda a: F.zip_with(part(a, 1, n), part(a, n + 1, n), lambda x, y: F.xxhash64(x, y))
    while size < window:
        step = min(size, window - size)
        digests, size = bound(digests, longer(step)), size + step

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        later = lambda a: part(a, 2, 1)
        pair = lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.expr("cast(array() as array<int>)"))
        places = bound(ordered, lambda s: F.sort_array(F.array_distinct(F.flatten(F.zip_with(s, later(s), pair)))))
        gaps = bound(places, lambda p: F.zip_with(p, later(p), lambda a, b: F.coalesce(F.least(b - a, F.lit(window)), F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda n, g: n + g)

    counted = bound(digests, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > window, counted).otherwise(0)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long) and base_failed.

    Words are runs of anything but ASCII white space.  A null text has none, so
    it fails, as does an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    split = docs.withColumn("_words", F.array_remove(F.split(text, f"[{SPACES}]+"), ""))
    return (
        split.withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words"), REPEAT_WINDOW).cast("long"),
            }
        )
        .drop("_words")
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    )


def statistic_vector(stats: DataFrame) -> DataFrame:
    """Add the transformed statistics; pseudo-words keep the rates of short texts near their group's."""
    return stats.withColumns(
        {
            "log_word_length": F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)),
            "symbol_rate": F.asinh(F.col("n_symbols") / (F.col("n_words") + 10)),
            "dup_line_share": F.col("n_dup_lines") / (F.col("n_lines") + 3),
            "repeat_share": F.col("n_repeat_words") / (F.col("n_words") + 10),
        }
    )


def with_distance(rows: DataFrame, estimate: DataFrame, names: list[str], groups: list[str]) -> DataFrame:
    """Add the squared Mahalanobis distance ``d2`` of each row from its group's estimate."""
    out = spread_join(rows, estimate, groups)
    for i, name in enumerate(names):
        known = sum((F.col(f"l{i}_{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"y{i}", (F.col(name) - F.col(f"m{i}") - known) / F.col(f"l{i}_{i}"))
    return out.withColumn("d2", sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(names))), F.lit(0.0))).select(*rows.columns, "d2")


def factored(moments: DataFrame, names: list[str], groups: list[str]) -> DataFrame:
    """Means and Cholesky factor of the covariance from columns m<i> and c<i>_<j>."""
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c{j}_{i}") - sum((F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
            least = FLOORS[names[i]] / 10
            moments = moments.withColumn(f"l{i}_{j}", F.sqrt(F.greatest(rest, F.lit(least * least))) if i == j else rest / F.col(f"l{j}_{j}"))
    return moments.select(*groups, *[f"m{i}" for i in range(len(names))], *[f"l{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def central_estimate(rows: DataFrame, names: list[str], groups: list[str], central: float = CENTRAL, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant mean and covariance factor of every group.

    Starts from medians and quartile ranges; each step keeps the ``central``
    share nearest to the current estimate, which never raises the determinant.
    """
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    floor = lambda i: FLOORS[names[i]] ** 2
    quartiles = rows.groupBy(*groups).agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, n in enumerate(names)])
    start = quartiles.withColumns(
        {f"m{i}": F.col(f"q{i}")[1] for i in range(len(names))}
        | {f"c{i}_{j}": F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floor(i) if i == j else F.lit(0.0) for i, j in pairs}
    )
    estimate = written(factored(start, names, groups), "estimate")
    for _ in range(steps):
        far = with_distance(rows, estimate, names, groups)
        limits = far.groupBy(*groups).agg(F.percentile_approx("d2", central, 1000).alias("limit"))
        near = spread_join(far, limits, groups).filter("d2 <= limit")
        means = near.groupBy(*groups).agg(
            *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
            *[F.avg(F.col(names[i]) * F.col(names[j])).alias(f"e{i}_{j}") for i, j in pairs],
        )
        moments = means.withColumns(
            {f"c{i}_{j}": CONSISTENCY * (F.col(f"e{i}_{j}") - F.col(f"m{i}") * F.col(f"m{j}")) + F.lit(floor(i) if i == j else 0.0) for i, j in pairs}
        )
        estimate = written(factored(moments, names, groups), "estimate")
    return estimate


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    furthest: float = FURTHEST,
) -> DataFrame:
    """Statistics of every document, ``base_failed``, the squared ``distance`` and ``kept``.

    A source with fewer than ``LEAST_GROUP`` documents of a language joins that
    language's other small sources; null languages and sources are groups like
    any other.  Documents that fail the base rules are left out of the estimates
    and have no distance.  Columns: document (key of id and text), doc_id, the
    statistics, base_failed, distance, kept.  One row per input row.
    """
    keys = keyed(docs.withColumns({"_lang": F.coalesce(F.col(lang_col).cast("string"), F.lit("")), "_source": F.coalesce(F.col(source_col).cast("string"), F.lit(""))}), id_col, text_col, "_lang", "_source")
    lines = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit("\n")) + 1
    stats = written(text_statistics(keys).withColumn("n_lines", lines).drop("text"), "statistics")
    sizes = stats.groupBy("_lang", "_source").agg((F.count("*") >= LEAST_GROUP).alias("large"))
    grouped = spread_join(stats, sizes, ["_lang", "_source"]).withColumn("_source", F.when(F.col("large"), F.col("_source")).otherwise(""))
    vectors = written(statistic_vector(grouped.drop("large")), "vectors")
    names, groups = list(FLOORS), ["_lang", "_source"]
    passed = vectors.filter("not base_failed")
    judged = with_distance(passed, central_estimate(passed, names, groups), names, groups)
    failed = vectors.filter("base_failed").withColumn("d2", F.lit(None).cast("double"))
    return judged.unionByName(failed).select(
        "document", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("d2").alias("distance"), (~F.col("base_failed") & (F.coalesce("d2", F.lit(0.0)) <= furthest)).alias("kept"),
    )
