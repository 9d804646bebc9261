"""Cox proportional-hazards models on Spark.

The fit never moves patient rows to the driver.  Rows are first compressed to
one weighted row per distinct (model, stratum, time, event, covariates).  Each
Newton-Raphson step adds up ``w * exp(eta)`` and its first and second moments
per (model, stratum, day); reverse running sums over the days of a stratum give
the risk sets, with Efron's correction for tied deaths.  The driver receives the
log-likelihood, the score and the p-by-p information of each model, and nothing
that grows with patients, deaths or days.

Several independent models (for example one per subgroup) are fitted together:
every step evaluates all of them in the same pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from kohort.functions.distributions import chi2_sf, normal_two_sided

Z95 = 1.959964
LAST_DEATHS = 32
SLICE_CELLS = 1 << 22
DAY_PARTS = 8
DAY = ["__model", "__stratum", "__time"]


@dataclass
class CoxModel:
    """Fitted coefficients and test quantities of one model."""

    key: object
    terms: list[str]
    coef: np.ndarray
    var: np.ndarray
    n: float
    events: float
    loglik0: float
    loglik: float
    score: float
    iterations: int
    converged: bool
    info: np.ndarray = field(repr=False, default=None)
    active: np.ndarray = field(repr=False, default=None)
    step: np.ndarray = field(repr=False, default=None)
    scale: np.ndarray = field(repr=False, default=None)

    @property
    def has_optimum(self) -> bool:
        """False where the likelihood has no maximum: a term is constant, or it keeps rising as a coefficient grows.

        At a maximum the next Newton step is next to nothing beside the coefficient
        and its error at the start.
        """
        j = self.active
        return bool(self.converged and np.all(np.abs(self.step[j]) <= 1e-3 * np.maximum(np.abs(self.coef[j]), self.scale[j])))

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.diag(self.var))


def compress_design(
    df: DataFrame,
    time: str,
    event: str,
    covariates: Sequence[str],
    strata: str | None = None,
    model: str | None = None,
    count: str | None = None,
) -> DataFrame:
    """Weighted distinct rows (model, stratum, time, event, x...) of the complete cases.

    Rows with a NULL in any used column are dropped.  The count ``w`` makes the
    fit exactly equal to one on the original rows.  ``count`` names a column that
    tells how many rows each row stands for.
    """
    used = [time, event, *covariates] + ([strata] if strata else []) + ([model] if model else [])
    d = df.dropna(subset=used)
    keys = [
        (F.col(model) if model else F.lit(0)).alias("__model"),
        (F.col(strata) if strata else F.lit(0)).alias("__stratum"),
        F.col(time).cast("int").alias("__time"),
        F.col(event).cast("int").alias("__event"),
    ] + [F.col(c).cast("double").alias(f"__x{i}") for i, c in enumerate(covariates)]
    return d.groupBy(*keys).agg(F.sum(F.col(count) if count else F.lit(1)).cast("double").alias("__w"))


def packed_design(design: DataFrame, p: int) -> DataFrame:
    """The rows of a compressed design in blocks, each of one (model, stratum, day), for many passes over them.

    A block is a matrix of weight, event and ``p`` covariates in the smallest type that
    holds its values exactly.  The blocks of a day lie in at most ``DAY_PARTS``
    partitions, so the number of daily sums does not grow with the rows.
    """
    values = ["__w", "__event", *[f"__x{j}" for j in range(p)]]
    schema = StructType([*[design.schema[c] for c in DAY], StructField("part", IntegerType()), StructField("kind", StringType()), StructField("block", BinaryType())])

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = 0
        for rows in frames:
            if rows.empty:
                continue
            cells = rows[values].to_numpy(float)
            firsts = np.flatnonzero(np.diff(rows.groupby(DAY, sort=False).ngroup(), prepend=-1))
            kind = next(k for k in ("i1", "i2", "f8") if k == "f8" or (np.abs(cells).max() < 1 << 8 * int(k[1]) - 1 and (cells == np.rint(cells)).all()))
            part = (part + 1) % DAY_PARTS
            packed = [own.tobytes() for own in np.split(cells.astype(kind), firsts[1:])]
            yield rows[DAY].iloc[firsts].assign(part=part, kind=kind, block=packed)

    return design.sortWithinPartitions(*DAY).mapInPandas(blocks, schema).repartition(*DAY, "part")


def _day_sums(design: DataFrame, betas: dict, means: dict, p: int) -> DataFrame:
    """Moments of every (model, stratum, day) of a design, packed or not, at the given coefficients, one array ``sums`` for each.

    In order: sums of ``w * exp(eta)`` times 1, x and the upper triangle of
    ``x x'`` over all rows, the same over deaths, then the deaths, their ``eta``
    and their x.  The rows of a block meet in matrix products, and tasks pass on sums
    of days, so what is shuffled depends on the calendar and not on the rows.
    """
    packed = design if "block" in design.columns else packed_design(design, p)
    upper = np.triu_indices(p + 1)
    schema = StructType([*[packed.schema[c] for c in DAY], StructField("sums", ArrayType(DoubleType()))])

    def table(sums: dict) -> pd.DataFrame:
        return pd.DataFrame(list(sums), columns=DAY).assign(sums=list(sums.values()))

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for *key, kind, block in (row for rows in frames for row in rows.itertuples(index=False, name=None)):
            key = tuple(key)
            cells = np.frombuffer(block, kind).reshape(-1, p + 2).astype(float)
            w, died = cells[:, 0].copy(), cells[:, 1] > 0
            x = cells[:, 1:]
            x[:, 0] = 1.0
            x[:, 1:] -= means[key[0]]
            eta = x[:, 1:] @ betas[key[0]]
            risk = w * np.exp(eta)
            every, last, dead = (x.T * risk) @ x, x[died], w[died]
            tied = (last.T * risk[died]) @ last
            sums = np.concatenate([every[upper], tied[upper], [dead.sum(), dead @ eta[died]], dead @ last[:, 1:]])
            found[key] = found[key] + sums if key in found else sums
            if len(found) * len(sums) > SLICE_CELLS:
                yield table(found)
                found = {}
        if found:
            yield table(found)

    def total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for *key, sums in (row for rows in frames for row in rows.itertuples(index=False, name=None)):
            key = tuple(key)
            found[key] = found[key] + sums if key in found else sums
        if found:
            yield table(found)

    return packed.select(*DAY, "kind", "block").mapInPandas(partial, schema).repartition(*DAY).mapInPandas(total, schema)


def tied_sums(risk: np.ndarray, tied: np.ndarray, deaths: np.ndarray, ties: str = "efron") -> list[np.ndarray]:
    """For each day the sums over its deaths of log a, 1/a, c/a, 1/a^2, c/a^2 and c^2/a^2.

    Death l of d has the share ``c = l/d``, and ``a`` is the risk set less that
    share of the tied deaths.  In units of the mean tied risk ``a`` falls by one
    from death to death, so all but the last deaths are sums of log k, 1/k and
    1/k^2 over a range, which Euler-Maclaurin series give; the last are added one
    by one.  Cost and memory do not depend on the number of deaths.
    """
    if ties != "efron":
        none = np.zeros(len(risk))
        return [deaths * np.log(risk), deaths / risk, none, deaths / risk**2, none, none]
    unit = tied / deaths
    top = risk / unit
    n = np.maximum(deaths - LAST_DEATHS, 0.0)
    low = top - n
    between = lambda power: top**-power - low**-power
    ratio = np.log1p(n / low)
    logs = top * ratio + n * np.log(low) - n + ratio / 2 + between(1.0) / 12 - between(3.0) / 360 + between(5.0) / 1260
    one = ratio + between(1.0) / 2 - between(2.0) / 12 + between(4.0) / 120 - between(6.0) / 252
    two = -between(1.0) + between(2.0) / 2 - between(3.0) / 6 + between(5.0) / 30 - between(7.0) / 42
    last = n[:, None] + np.arange(LAST_DEATHS)
    here = last < deaths[:, None]
    k = np.where(here, top[:, None] - last, 1.0)
    last = last * here
    return [
        deaths * np.log(unit) + logs + np.log(k).sum(1),
        (one + (here / k).sum(1)) / unit,
        (top * one - n + (last / k).sum(1)) / (deaths * unit),
        (two + (here / k**2).sum(1)) / unit**2,
        (top * two - one + (last / k**2).sum(1)) / (deaths * unit**2),
        (top**2 * two - 2 * top * one + n + (last**2 / k**2).sum(1)) / (deaths * unit) ** 2,
    ]


def _likelihood(design: DataFrame, betas: dict, means: dict, p: int, ties: str) -> dict:
    """Log partial likelihood, score and information of every model."""
    return {key: sums[0] for key, sums in _weighted_likelihood(design, betas, means, p, ties, (0,)).items()}


def _weighted_likelihood(design: DataFrame, betas: dict, means: dict, p: int, ties: str, powers: Sequence[int]) -> dict:
    """For each power, every model's likelihood, score and information with each death day counted ``day ** power`` times.

    A task holds the daily sums of one stratum, so its memory depends on the
    calendar and the number of terms only.
    """
    upper = np.triu_indices(p)
    q = 1 + p + len(upper[0])

    def stratum(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("__time", ascending=False)
        days, sums = rows["__time"].to_numpy(np.int64), np.stack(rows["sums"])
        sums[:, :q] = np.cumsum(sums[:, :q], axis=0)
        days, sums = days[sums[:, 2 * q] > 0], sums[sums[:, 2 * q] > 0]
        risk, tied, (deaths, eta) = sums[:, :q], sums[:, q : 2 * q], sums[:, 2 * q : 2 * q + 2].T
        r, t = risk[:, 1 : p + 1], tied[:, 1 : p + 1]
        logs, *shares = tied_sums(risk[:, 0], tied[:, 0], deaths, ties)
        values = []
        for weight in (days.astype(float) ** power for power in powers):
            a1, ca1, a2, ca2, cca2 = (share * weight for share in shares)
            info = np.zeros((p, p))
            info[upper] = a1 @ risk[:, p + 1 :] - ca1 @ tied[:, p + 1 :]
            info = info + np.triu(info, 1).T
            cross = (r * ca2[:, None]).T @ t
            info -= (r * a2[:, None]).T @ r - cross - cross.T + (t * cca2[:, None]).T @ t
            score = weight @ sums[:, 2 * q + 2 :] - a1 @ r + ca1 @ t
            values += [[weight @ (eta - logs)], score, info.ravel()]
        values = np.concatenate(values)
        return pd.DataFrame({"__model": rows["__model"].iloc[0], "i": np.arange(len(values), dtype=np.int32), "v": values})

    schema = StructType([design.schema["__model"], StructField("i", IntegerType()), StructField("v", DoubleType())])
    parts = _day_sums(design, betas, means, p).groupBy("__model", "__stratum").applyInPandas(stratum, schema)
    out = {}
    for key, rows in parts.groupBy("__model", "i").agg(F.sum("v").alias("v")).toPandas().groupby("__model"):
        values = rows.sort_values("i")["v"].to_numpy().reshape(len(powers), -1)
        out[key] = [(v[0], v[1 : p + 1], v[p + 1 :].reshape(p, p)) for v in values]
    return out


def fit_cox(
    design: DataFrame,
    terms: Sequence[str],
    ties: str = "efron",
    max_iter: int = 20,
    eps: float = 1e-9,
    active_terms: dict | None = None,
) -> dict:
    """Newton-Raphson fit of every model in a compressed design; returns ``{model key: CoxModel}``.

    Covariates are centred on their (weighted) means for numerical stability;
    coefficients do not depend on it.  A step that lowers the likelihood is
    halved.  Convergence is a relative change of the log-likelihood below
    ``eps``, as in the common reference implementations.  ``active_terms`` names the
    terms of each model; the others keep coefficient 0, as if they were not in it.
    """
    p = len(terms)
    design = design.persist()
    packed = packed_design(design, p).persist()
    try:
        base = design.groupBy("__model").agg(
            F.sum("__w").alias("n"),
            F.sum(F.col("__w") * F.col("__event")).alias("events"),
            *[(F.sum(F.col("__w") * F.col(f"__x{j}")) / F.sum("__w")).alias(f"m{j}") for j in range(p)],
        ).collect()
        if not base:
            return {}
        means = {r["__model"]: np.array([r[f"m{j}"] for j in range(p)], dtype=float) for r in base}
        counts = {r["__model"]: (float(r["n"]), float(r["events"])) for r in base}
        betas = {k: np.zeros(p) for k in means}
        used = {k: np.flatnonzero([active_terms is None or t in active_terms[k] for t in terms]) for k in means}

        def solved(k, info, score):
            out = np.zeros(p)
            out[used[k]] = np.linalg.solve(info[np.ix_(used[k], used[k])], score[used[k]])
            return out

        evaluate = lambda bs: _likelihood(packed, bs, means, p, ties)
        state = evaluate(betas)
        start = dict(state)
        iters = {k: 0 for k in betas}
        done = {k: False for k in betas}
        failed: set = set()
        proposal = {}
        halving = {k: False for k in betas}
        # every pass over the data (a Newton step or a halved step) counts as one iteration
        for _ in range(max_iter):
            active = [k for k in betas if not done[k]]
            for k in active:
                if halving[k]:
                    proposal[k] = (proposal[k] + betas[k]) / 2.0
                    continue
                _, U, info = state[k]
                try:
                    proposal[k] = betas[k] + solved(k, info, U)
                except np.linalg.LinAlgError:
                    # a singular information matrix (a constant or separating term in this model):
                    # stop this model where it is; its errors are reported as NaN
                    done[k] = True
                    failed.add(k)
            active = [k for k in active if not done[k]]
            if not active:
                break
            trial = {k: (proposal[k] if k in active else betas[k]) for k in betas}
            new_state = evaluate(trial)
            for k in active:
                iters[k] += 1
                old_l, new_l = state[k][0], new_state[k][0]
                if not np.isfinite(new_l) or new_l < old_l:
                    halving[k] = True
                    continue
                halving[k] = False
                converged = new_l != 0 and abs(1.0 - old_l / new_l) <= eps
                betas[k], state[k] = proposal[k], new_state[k]
                if converged:
                    done[k] = True
        models = {}
        for k in betas:
            l0, u0, i0 = start[k]
            lk, uk, ik = state[k]
            var, own = np.full((p, p), np.nan), np.ix_(used[k], used[k])
            try:
                var[own] = np.linalg.inv(ik[own])
            except np.linalg.LinAlgError:
                pass
            try:
                step = solved(k, ik, uk)
            except np.linalg.LinAlgError:
                step = np.full(p, np.nan)
            try:
                score = float(u0 @ solved(k, i0, u0))
            except np.linalg.LinAlgError:
                score = float("nan")
            models[k] = CoxModel(
                key=k, terms=list(terms), coef=betas[k], var=var, n=counts[k][0], events=counts[k][1],
                loglik0=l0, loglik=lk, score=score, iterations=iters[k], converged=done[k] and k not in failed, info=ik, active=used[k],
                step=step, scale=np.diag(i0).clip(1e-300) ** -0.5,
            )
        return models
    finally:
        packed.unpersist()
        design.unpersist()


def cox(
    df: DataFrame,
    time: str,
    event: str,
    covariates: Sequence[str],
    strata: str | None = None,
    model: str | None = None,
    ties: str = "efron",
    active_terms: dict | None = None,
) -> dict:
    """Compress and fit in one call; returns ``{model key: CoxModel}``."""
    return fit_cox(compress_design(df, time, event, covariates, strata, model), covariates, ties, active_terms=active_terms)


# ----------------------------------------------------------------------------- reports

REPORT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("term", StringType()),
        StructField("n", LongType()),
        StructField("events", LongType()),
        StructField("coef", DoubleType()),
        StructField("hr", DoubleType()),
        StructField("se", DoubleType()),
        StructField("z", DoubleType()),
        StructField("p_value", DoubleType()),
        StructField("lower", DoubleType()),
        StructField("upper", DoubleType()),
        StructField("effect", StringType()),
    ]
)


def _safe_exp(x: float) -> float:
    """exp that gives inf on overflow and NaN for NaN (diverging or singular fits)."""
    if x != x:
        return float("nan")
    try:
        return math.exp(x)
    except OverflowError:
        return float("inf")


def classify_effect(lower: float, upper: float) -> str:
    """Adverse when the whole interval is above 1, Protective when below, else Inconclusive."""
    if lower != lower or upper != upper:
        return "Inconclusive"
    if lower > 1:
        return "Adverse"
    if upper < 1:
        return "Protective"
    return "Inconclusive"


def hazard_ratio_report(spark: SparkSession, models: dict, z: float = Z95, labels: dict | None = None) -> DataFrame:
    """Per model and term: coefficient, hazard ratio, SE, z, p, Wald interval and effect label."""
    rows = []
    labels = labels or {}
    for key, m in models.items():
        se = m.se
        zs = m.coef / se
        ps = normal_two_sided(zs)
        for j, term in ((j, m.terms[j]) for j in m.active):
            lo, hi = _safe_exp(m.coef[j] - z * se[j]), _safe_exp(m.coef[j] + z * se[j])
            rows.append(
                (str(key), labels.get(term, term), int(round(m.n)), int(round(m.events)), float(m.coef[j]), _safe_exp(m.coef[j]),
                 float(se[j]), float(zs[j]), float(ps[j]), lo, hi, classify_effect(lo, hi))
            )
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def model_tests(spark: SparkSession, models: dict) -> DataFrame:
    """Likelihood-ratio, Wald and score tests of each model against the null model."""
    rows = []
    for key, m in models.items():
        p = len(m.active)
        lr = 2.0 * (m.loglik - m.loglik0)
        wald = float(m.coef @ m.info @ m.coef)
        rows.append(
            (str(key), int(round(m.n)), int(round(m.events)), float(lr), float(chi2_sf(lr, p)), wald, float(chi2_sf(wald, p)),
             float(m.score), float(chi2_sf(m.score, p)), p, int(m.iterations), bool(m.converged))
        )
    schema = "model string, n bigint, events bigint, lr double, lr_p double, wald double, wald_p double, score double, score_p double, dof int, iterations int, converged boolean"
    return spark.createDataFrame(rows, schema)


def proportionality_tests(df: DataFrame, models: dict, time: str, event: str, strata: str | None = None, model: str | None = None, ties: str = "efron") -> DataFrame:
    """Whether effects stay constant: score tests for adding each term times the day of follow-up, and all of them at once.

    The added coefficients are 0 and the fitted ones at their optimum, so one pass
    gives every sum, weighted by the day and its square.  A singular test is NaN.
    """
    terms = next(iter(models.values())).terms if models else []
    design = compress_design(df, time, event, terms, strata, model)
    betas = {key: m.coef for key, m in models.items()}
    means = {r["__model"]: np.array(r[1:], float) for r in design.groupBy("__model").agg(*[F.avg(f"__x{j}") for j in range(len(terms))]).collect()} if terms else {}
    rows = []
    for key, sums in (_weighted_likelihood(design, betas, means, len(terms), ties, (0, 1, 2)) if terms else {}).items():
        (_, _, plain), (_, score, mixed), (_, _, squared) = sums
        on = models[key].active
        plain, mixed, squared, score = (x[np.ix_(on, on)] if x.ndim == 2 else x[on] for x in (plain, mixed, squared, score))
        with np.errstate(all="ignore"):
            left = squared - mixed @ np.linalg.pinv(plain, hermitian=True) @ mixed
            single = np.where(np.diag(left) > 0, score**2 / np.diag(left), np.nan)
        every = float(score @ np.linalg.pinv(left, hermitian=True) @ score)
        for term, chisq, dof in [*zip([terms[j] for j in on], single, [1] * len(on)), ("GLOBAL", every, len(on))]:
            rows.append((str(key), term, float(chisq), dof, float(chi2_sf(chisq, dof)) if chisq == chisq else float("nan")))
    return df.sparkSession.createDataFrame(rows, "model string, term string, chisq double, dof int, p_value double")


@F.pandas_udf(DoubleType())
def _efron_increment(risk: pd.Series, tied: pd.Series, deaths: pd.Series) -> pd.Series:
    return pd.Series(tied_sums(*[c.to_numpy(float) for c in (risk, tied, deaths)])[1])


def with_predictor(df: DataFrame, models: dict, covariates: Sequence[str], model: str) -> DataFrame:
    """Complete rows of the fitted models with ``__risk``, exp(b'x) on the original (uncentred) covariates.

    Coefficients come from a broadcast table with one row per model.
    """
    key_type = df.schema[model].dataType.simpleString()
    fields = ", ".join([f"__model {key_type}", *[f"__b{j} double" for j in range(len(covariates))]])
    coef = df.sparkSession.createDataFrame([(k, *[float(v) for v in m.coef]) for k, m in models.items()], fields)
    rows = df.dropna(subset=[model, *covariates]).join(F.broadcast(coef), F.col(model) == F.col("__model"))
    return rows.withColumn("__risk", F.exp(sum((F.col(f"__b{j}") * F.col(c).cast("double") for j, c in enumerate(covariates)), F.lit(0.0))))


def baseline_hazard_by_model(
    df: DataFrame, models: dict, time: str, event: str, covariates: Sequence[str], strata: str, model: str, ties: str = "efron", count: str | None = None
) -> DataFrame:
    """Cumulative baseline hazard per (model, stratum, death day) for many models fitted together.

    One aggregate gives the sums of every day; running sums over the days of a
    stratum give the risk sets and the hazard.  ``count`` names a column that tells
    how many rows each row stands for.
    """
    died, n = F.col(event) == 1, F.col(count) if count else F.lit(1)
    per = with_predictor(df.dropna(subset=[time, event, strata]), models, covariates, model).groupBy(
        F.col(model).alias("model"), F.col(strata).alias("stratum"), F.col(time).cast("int").alias("time")
    ).agg(
        F.sum(n * F.col("__risk")).alias("s0"), F.sum(F.when(died, n * F.col("__risk")).otherwise(0.0)).alias("d0"), F.sum(F.when(died, n).otherwise(0)).cast("double").alias("d")
    )
    days = Window.partitionBy("model", "stratum").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("risk", F.sum("s0").over(days.orderBy(F.desc("time")))).filter("d > 0")
    step = _efron_increment("risk", "d0", "d") if ties == "efron" else F.col("d") / F.col("risk")
    return per.withColumn("increment", step).select("model", "stratum", "time", F.sum("increment").over(days.orderBy("time")).alias("cum_hazard"))


def adjusted_survival_by_model(
    df: DataFrame, models: dict, hazard: DataFrame, covariates: Sequence[str], model: str, horizon: int | None = 90, ways: int = 32
) -> DataFrame:
    """Direct-adjusted curves: for each stratum and death day the mean of ``exp(-H0(t) exp(b'x))`` over all rows of the model.

    Rows are counted per distinct risk first.  Each count meets its model's
    curves, one row per stratum, dealt over ``ways`` partitions, and the products
    are added up as they arise.
    """
    counts = with_predictor(df, models, covariates, model).groupBy(F.col(model).alias("model"), F.col("__risk").alias("risk")).agg(F.count("*").alias("n"))
    points = hazard if horizon is None else hazard.filter(F.col("time") <= horizon)
    curves = points.groupBy("model", "stratum").agg(F.collect_list(F.struct("time", "cum_hazard")).alias("curve"))
    curves = curves.withColumn("way", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ways - 1).cast("long"))))
    dealt = counts.withColumn("way", F.pmod(F.xxhash64("risk"), F.lit(ways)))
    cells = dealt.join(curves, ["model", "way"]).select("model", "stratum", "risk", "n", F.inline("curve"))
    survival = F.sum(F.col("n") * F.exp(-F.col("cum_hazard") * F.col("risk"))) / F.sum("n")
    return cells.groupBy("model", "stratum", "time").agg(survival.alias("surv"))


def baseline_hazard(df: DataFrame, model: CoxModel, time: str, event: str, covariates: Sequence[str], strata: str | None = None, ties: str = "efron") -> DataFrame:
    """Cumulative baseline hazard of one model per stratum and death day."""
    rows = df.withColumn("__one", F.lit(0)).withColumn("__curve", F.col(strata) if strata else F.lit(0))
    return baseline_hazard_by_model(rows, {0: model}, time, event, covariates, "__curve", "__one", ties).drop("model")


def adjusted_survival(df: DataFrame, model: CoxModel, hazard: DataFrame, covariates: Sequence[str], horizon: int | None = 90) -> DataFrame:
    """Direct-adjusted survival of one model per stratum and death day."""
    rows, curves = df.withColumn("__one", F.lit(0)), hazard.withColumn("model", F.lit(0))
    return adjusted_survival_by_model(rows, {0: model}, curves, covariates, "__one", horizon).drop("model")
