"""Feature engineering: encoders, leakage and near-constant pruning, filling, Box-Cox,
collinearity (VIF), scaling and a seeded, partition-independent train/test split.

Statistics are gathered in one aggregate per step and enter the plan as literals; the
only matrices that reach the driver are p x p Gram matrices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.stats import exact_median
from tessera.functions.text import col_of, is_number
from tessera.operators.profile import value_counts
from tessera.session import checkpoint_dir

NAN_CATEGORY = "nan"

# Most label codes that are written into a plan instead of being joined.
MAX_MAPPED_VALUES = 2_000


# --------------------------------------------------------------------- encoders

def frequency_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, code)``: a value's row count; NULL gets 0."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col_of(c).cast("string").alias("value"))
                                         for c in cols])).alias("e")).select("e.*")
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("column_name", "value",
                          F.when(F.col("value").isNull(), F.lit(0)).otherwise(F.col("n")).cast("bigint").alias("code"))


def _coded(df: DataFrame, codes: DataFrame, cols: Sequence[str], missing: str | None, unseen: int | None) -> DataFrame:
    """Replace each column by its code with one join per column; NULL is looked up as ``missing``."""
    out = df
    for c in cols:
        table = codes.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        out = out.join(table, F.coalesce(col_of(c).cast("string"), F.lit(missing)) == F.col("_value"), "left")
        out = out.select(*[F.coalesce(F.col("_code"), F.lit(unseen)).cast("bigint").alias(x) if x == c else col_of(x)
                           for x in df.columns])
    return out


def apply_frequency(df: DataFrame, codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by its row counts; NULL and unseen values get 0."""
    return _coded(df, codes, cols, None, 0)


def label_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, code)``: 0-based rank of the text in code-point order; NULL is ``nan``.

    Distinct values are sorted over range partitions. A value's rank is its place in its partition plus
    the sizes of the partitions before, so only one count per partition is ever brought together.
    """
    checkpoint_dir(df.sparkSession)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.coalesce(col_of(c).cast("string"), F.lit(NAN_CATEGORY)).alias("value")) for c in cols]
    values = df.select(F.explode(F.array(*pairs)).alias("e")).select("e.*").distinct()
    # The id holds the partition's number above its lowest 33 bits and the row's place in these.
    placed = (values.repartitionByRange("column_name", "value").sortWithinPartitions("column_name", "value")
              .withColumn("_id", F.monotonically_increasing_id())
              .select("column_name", "value", F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND(F.lit(2 ** 33 - 1)).alias("_place"))
              .checkpoint())
    counts = placed.groupBy("_part", "column_name").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_part", "column_name", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    # One row per partition and column.
    return placed.join(F.broadcast(starts), ["_part", "column_name"]).select(
        "column_name", "value", (F.col("_start") + F.col("_place")).cast("int").alias("code"))


def apply_label(df: DataFrame, codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Map each column to its label code; unseen values map to NULL.

    Up to ``MAX_MAPPED_VALUES`` codes become part of the plan, more are joined.
    """
    cols = [c for c in df.columns if c in cols]
    rows = codes.where(F.col("column_name").isin(cols)).limit(MAX_MAPPED_VALUES + 1).collect()
    if len(rows) > MAX_MAPPED_VALUES:
        return _coded(df, codes, cols, NAN_CATEGORY, None)
    maps = {}
    for r in rows:
        maps.setdefault(r["column_name"], []).extend([F.lit(r["value"]), F.lit(r["code"])])
    return df.select(*[F.create_map(*maps[c])[F.coalesce(col_of(c).cast("string"), F.lit(NAN_CATEGORY))].cast("bigint").alias(c)
                       if c in maps else col_of(c) for c in df.columns])


def encode_columns(df: DataFrame, encoding: Mapping[str, str]) -> DataFrame:
    """Apply ``{column: 'frequency' | 'label'}``; absent columns are skipped, other strategies mean label."""
    freq = [c for c, s in encoding.items() if c in df.columns and s == "frequency"]
    label = [c for c, s in encoding.items() if c in df.columns and s != "frequency"]
    out = df
    if freq:
        out = apply_frequency(out, frequency_codes(out, freq), freq)
    if label:
        out = apply_label(out, label_codes(out, label), label)
    return out


# --------------------------------------------------------------------- pruning

def drop_leakage(df: DataFrame, drop: Sequence[str], target: str) -> DataFrame:
    """Drop listed columns (absent ones ignored), then rows whose target is missing or not a number."""
    kept = df.drop(*[c for c in drop if c in df.columns])
    types = {f.name: f.dataType for f in kept.schema.fields}
    t = col_of(target)
    if isinstance(types[target], T.StringType):
        return kept.where(is_number(t))
    if isinstance(types[target], (T.DoubleType, T.FloatType)):
        return kept.where(t.isNotNull() & ~F.isnan(t))
    return kept.where(t.isNotNull())


def nzv_decisions(df: DataFrame, threshold: float = 0.95, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: share of its commonest present value; dropped when >= threshold.

    One value-count table for all columns; an all-missing column scores 0.
    """
    spark = df.sparkSession
    cols = [c for c in df.columns if c not in exclude]
    counts = value_counts(df, cols)
    st = {r["column_name"]: (r["top"], r["total"]) for r in counts.groupBy("column_name").agg(
        F.max("n").alias("top"), F.sum("n").alias("total")).collect()}
    rows = []
    for c in cols:
        top, total = st.get(c, (0, 0))
        share = top / total if total else 0.0
        rows.append((c, share, share >= threshold))
    return spark.createDataFrame(rows, "column_name string, top_share double, dropped boolean")


def fill_non_finite_decisions(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: ``kept``, ``filled`` (with the exact median) or ``dropped``.

    In numeric columns +-inf, NaN and NULL are missing: a column with no present value is
    dropped, others are filled with the median of present values. A non-numeric column
    with a NULL is dropped.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in df.columns if c not in exclude]
    num = [c for c in cols if isinstance(types[c], T.NumericType)]

    def present(c) -> Column:
        v = col_of(c).cast("double")
        return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)

    st = df.agg(*[F.count_if(present(c).isNull()).alias(f"m{i}") for i, c in enumerate(num)],
                *[F.count(present(c)).alias(f"p{i}") for i, c in enumerate(num)],
                *[F.count_if(col_of(c).isNull()).alias(f"t{i}") for i, c in enumerate(cols)]).first()
    gaps = {c: int(st[f"m{i}"]) for i, c in enumerate(num)}
    pres = {c: int(st[f"p{i}"]) for i, c in enumerate(num)}
    to_fill = [c for c in num if gaps[c] and pres[c]]
    med = exact_median(df, {c: present(c) for c in to_fill})
    rows = []
    for i, c in enumerate(cols):
        if c in gaps:
            if pres[c] == 0:
                rows.append((c, "dropped", gaps[c], None))
            elif gaps[c]:
                rows.append((c, "filled", gaps[c], med[c]))
            else:
                rows.append((c, "kept", 0, None))
        else:
            nulls = int(st[f"t{i}"])
            rows.append((c, "dropped" if nulls else "kept", 0, None))
    return spark.createDataFrame(rows, "column_name string, action string, n_filled bigint, fill_value double")


def apply_fill_non_finite(df: DataFrame, decisions: DataFrame | list) -> DataFrame:
    rows = decisions.collect() if isinstance(decisions, DataFrame) else decisions
    spec = {r["column_name"]: r for r in rows}
    out = []
    for c in df.columns:
        r = spec.get(c)
        if r is None:
            out.append(col_of(c))
        elif r["action"] == "dropped":
            continue
        elif r["action"] == "filled":
            v = col_of(c).cast("double")
            ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
            out.append(F.when(ok, v).otherwise(F.lit(r["fill_value"])).alias(c))
        else:
            out.append(col_of(c))
    return df.select(*out)


# --------------------------------------------------------------------- Box-Cox

@dataclass
class BoxCoxFit:
    n: int
    shift: float
    lam: float
    log_likelihood: float


def _boxcox_expr(y: Column, lam: float) -> Column:
    if abs(lam) < 1e-12:
        return F.log(y)
    # (y^lam - 1)/lam = expm1(lam * ln y)/lam, stable for small lam
    return F.expm1(F.lit(lam) * F.log(y)) / F.lit(lam)


def boxcox_fit(df: DataFrame, target: str, grid: Sequence[float] | None = None, passes: int = 5,
               points: int = 41) -> BoxCoxFit:
    """Maximum-likelihood Box-Cox power of a target shifted positive.

    Shift ``s = max(0, -min y) + 1e-6``; the log-likelihood
    ``(lam - 1)·Σ ln(y+s) - n/2·ln var_pop(y')`` is evaluated for a whole grid of
    powers in one aggregate, and the grid is refined around the best point.
    """
    y = col_of(target).cast("double")
    vals = df.select(F.when(~F.isnan(y), y).alias("_y")).where(F.col("_y").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.min("_y").alias("lo")).first()
    n = int(st["n"])
    if n == 0:
        raise ValueError("Box-Cox needs at least one target value")
    shift = max(0.0, -float(st["lo"])) + 1e-6
    shifted = vals.select((F.col("_y") + F.lit(shift)).alias("_z"))
    sum_log = shifted.agg(F.sum(F.log("_z"))).first()[0]
    lo, hi = -5.0, 5.0
    grid = list(grid) if grid else list(np.linspace(lo, hi, points))
    best_lam, best_ll = None, -math.inf
    for _ in range(passes):
        row = shifted.agg(*[F.var_pop(_boxcox_expr(F.col("_z"), float(l))).alias(f"v{k}") for k, l in enumerate(grid)]).first()
        for k, l in enumerate(grid):
            var = row[f"v{k}"]
            if var is None or var <= 0 or math.isnan(var) or math.isinf(var):
                continue
            ll = (l - 1.0) * sum_log - n / 2.0 * math.log(var)
            if ll > best_ll:
                best_lam, best_ll = float(l), float(ll)
        if best_lam is None:
            break
        step = (grid[1] - grid[0]) if len(grid) > 1 else 0.1
        grid = list(np.linspace(best_lam - step, best_lam + step, points))
    if best_lam is None:
        best_lam, best_ll = 1.0, float("nan")
    return BoxCoxFit(n=n, shift=shift, lam=best_lam, log_likelihood=best_ll)


def boxcox_apply(c: Column, fit: BoxCoxFit) -> Column:
    return _boxcox_expr(c + F.lit(fit.shift), fit.lam)


def inverse_boxcox(v: Column, lam: float | None, shift: float = 0.0) -> Column:
    """Back to target units: ``(v·lam + 1)^(1/lam) - shift`` (``exp(v) - shift`` at 0), clamped at 0.

    NULL outside the domain ``v·lam + 1 <= 0``; NaN stays NaN; the identity without a power.
    """
    if lam is None:
        return v
    nan = F.lit(float("nan"))
    if abs(lam) < 1e-12:
        raw = F.exp(v)
        inside = F.lit(True)
    else:
        base = v * F.lit(lam) + F.lit(1.0)
        inside = base > 0
        raw = F.pow(base, F.lit(1.0 / lam))
    value = F.greatest(raw - F.lit(shift), F.lit(0.0))
    return (F.when(v.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(v), nan)
            .when(inside, value))


# --------------------------------------------------------------------- collinearity

def gram_matrix(df: DataFrame, cols: Sequence[str], intercept: bool = False) -> tuple[np.ndarray, int]:
    """``XᵀX`` (with a leading column of ones when ``intercept``) and the row count, in one aggregate."""
    xs = ([F.lit(1.0)] if intercept else []) + [col_of(c).cast("double") for c in cols]
    p = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    for a in range(p):
        for b in range(a, p):
            aggs.append(F.sum(xs[a] * xs[b]).alias(f"g{a}_{b}"))
    row = df.agg(*aggs).first()
    g = np.zeros((p, p))
    for a in range(p):
        for b in range(a, p):
            g[a, b] = g[b, a] = row[f"g{a}_{b}"] or 0.0
    return g, int(row["n"])


def vif_from_gram(g: np.ndarray) -> list[float | None]:
    """Uncentred VIF ``G_jj · (G⁻¹)_jj``; None (infinite) when G is singular."""
    p = g.shape[0]
    if p == 0:
        return []
    if p == 1:
        return [1.0]
    if np.linalg.matrix_rank(g) < p:
        return [None] * p
    inv = np.linalg.inv(g)
    return [float(g[j, j] * inv[j, j]) for j in range(p)]


def vif_prune_order(g: np.ndarray, names: Sequence[str], threshold: float) -> list[tuple[str, int | None, float | None]]:
    """Drop the highest VIF (first listed on ties; singular is infinite) until all <= threshold
    or one column is left. Returns ``(name, drop_step, vif_at_drop)``."""
    remaining = list(range(len(names)))
    steps: dict[int, tuple[int, float]] = {}
    step = 0
    while len(remaining) > 1:
        sub = g[np.ix_(remaining, remaining)]
        vifs = vif_from_gram(sub)
        scores = [math.inf if v is None else v for v in vifs]
        worst = max(scores)
        if worst <= threshold:
            break
        pos = scores.index(worst)
        step += 1
        steps[remaining[pos]] = (step, worst)
        remaining.pop(pos)
    return [(n, steps[i][0] if i in steps else None, steps[i][1] if i in steps else None) for i, n in enumerate(names)]


# --------------------------------------------------------------------- scaling

def scale_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of present values (NaN missing)."""
    def v(c):
        x = col_of(c).cast("double")
        return F.when(~F.isnan(x), x)
    row = df.agg(*[F.avg(v(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(v(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def apply_scale(df: DataFrame, stats: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    out = []
    for c in df.columns:
        if c in stats:
            mean, sd = stats[c]
            x = col_of(c).cast("double")
            x = F.when(~F.isnan(x), x)
            if mean is None:
                out.append(x.alias(c))
            elif not sd:
                out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((x - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            out.append(col_of(c))
    return df.select(*out)


# --------------------------------------------------------------------- split

def split_hash(key: Column, seed: int) -> Column:
    """A 32-bit pseudo-random number fixed by the seed and the row key alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def test_count(n: int, ratio: float) -> int:
    """Test rows: ``ceil((1 - ratio)·n)`` in double floating point."""
    return int(math.ceil((1.0 - ratio) * n))


def train_test_split(df: DataFrame, key: str, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test'): the test rows are those with the least
    ``(hash(seed, key), key)``, exactly ``ceil((1 - ratio)·n)`` of them.

    The cut is found without sorting the table: counts per 16-bit hash prefix, then
    counts per hash inside the boundary prefix, then the few keys sharing the boundary
    hash. The split itself is a projection with literal bounds.
    """
    h = split_hash(col_of(key), seed)
    hashed = df.select("*", h.alias("_h"))
    n = hashed.count()
    n_test = test_count(n, ratio)
    if n_test <= 0:
        return df.withColumn("split", F.lit("train"))
    if n_test >= n:
        return df.withColumn("split", F.lit("test"))
    prefix = sorted((r["p"], r["c"]) for r in hashed.groupBy(F.shiftright("_h", 16).alias("p")).count()
                    .withColumnRenamed("count", "c").collect())
    acc = 0
    for p, c in prefix:
        if acc + c >= n_test:
            boundary_prefix, before = p, acc
            break
        acc += c
    inner = sorted((r["_h"], r["c"]) for r in hashed.where(F.shiftright("_h", 16) == boundary_prefix)
                   .groupBy("_h").agg(F.count(F.lit(1)).alias("c")).collect())
    acc = before
    for hv, c in inner:
        if acc + c >= n_test:
            boundary_hash, need = hv, n_test - acc
            break
        acc += c
    keys = sorted(r[0] for r in hashed.where(F.col("_h") == boundary_hash).select(col_of(key)).collect()
                  if r[0] is not None)
    n_null = hashed.where((F.col("_h") == boundary_hash) & col_of(key).isNull()).count()
    # NULL keys sort first inside the boundary hash
    take_null = min(n_null, need)
    need_keys = need - take_null
    last_key = keys[need_keys - 1] if need_keys > 0 else None
    in_test = (F.col("_h") < F.lit(boundary_hash))
    at_boundary = F.col("_h") == F.lit(boundary_hash)
    if take_null:
        in_test = in_test | (at_boundary & col_of(key).isNull())
    if last_key is not None:
        in_test = in_test | (at_boundary & (col_of(key) <= F.lit(last_key)))
    return hashed.select(*[col_of(c) for c in df.columns],
                         F.when(in_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))
