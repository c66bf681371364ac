"""Distributed statistics the built-in aggregates do not give exactly at scale.

* ``exact_quantiles``: exact order statistics by selection. An approximate sketch
  brackets each wanted rank, a counting pass narrows the bracket, and only the few
  values inside the final bracket reach the driver. No column is ever buffered in
  one task, unlike the ``percentile`` aggregate over a global group.
* ``cumulative_by_value``: running sums over the sorted distinct values of a group
  (empirical distribution functions, average ranks). Large groups are cut into
  value ranges; each range is summed in its own window partition and shifted by
  the totals of the ranges below it.
* p-values for the chi-square and two-sample Kolmogorov-Smirnov tests, computed
  on the driver from a handful of statistics.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of the bracketing sketch (relative rank error 1/accuracy).
SKETCH_ACCURACY = 100_000
# Most values a final bracket may hold before it is narrowed further.
BRACKET_LIMIT = 200_000
# Sub-ranges a too-wide bracket is cut into per narrowing pass.
NARROW_BUCKETS = 1024


def bit_words(flags: Sequence[Column]) -> list[Column]:
    """Boolean columns as bits of as few positive BIGINTs as hold them, 62 to each."""
    words = []
    for start in range(0, len(flags), 62):
        word = F.lit(0).cast("bigint")
        for i, flag in enumerate(flags[start:start + 62]):
            word = word + F.when(flag, F.lit(1 << i)).otherwise(0)
        words.append(word)
    return words


def order_ranks(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    """For each probability the (lower rank, upper rank, weight) of linear interpolation."""
    out = []
    for p in probs:
        h = (n - 1) * p
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, h - lo))
    return out


def exact_quantiles(df: DataFrame, series: Mapping[str, Column], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles of several numeric expressions.

    ``series`` maps a label to a DOUBLE expression over ``df``; NULL values are
    left out (callers turn NaN into NULL first). Returns, per label, one value per
    probability, or ``None`` values when the series has no value.
    """
    labels = list(series)
    if not labels:
        return {}
    exprs = {lab: series[lab].cast("double") for lab in labels}
    # several passes follow, which read the few numbers instead of the source
    base = df.select(*[exprs[lab].alias(f"v{i}") for i, lab in enumerate(labels)]).persist()
    numbers = base
    # infinities are counted here and left out of the search, whose ranges must be finite
    infinite = [F.col(f"v{i}") == F.lit(sign * math.inf) for sign in (-1, 1) for i in range(len(labels))]
    counts = base.agg(*[F.count(f"v{i}").alias(f"n{i}") for i in range(len(labels))],
                      *[F.count_if(c).alias(f"i{k}") for k, c in enumerate(infinite)]).first()
    ns = {lab: int(counts[f"n{i}"]) for i, lab in enumerate(labels)}
    lows = [int(counts[f"i{i}"]) for i in range(len(labels))]
    finite = {lab: ns[lab] - lows[i] - int(counts[f"i{len(labels) + i}"]) for i, lab in enumerate(labels)}
    base = base.select(*[F.when(F.abs(f"v{i}") != math.inf, F.col(f"v{i}")).alias(f"v{i}") for i in range(len(labels))])

    # wanted order statistics: (label index, rank)
    wanted: dict[tuple[int, int], float | None] = {}
    plan: dict[str, list[tuple[int, int, float]]] = {}
    for i, lab in enumerate(labels):
        n = ns[lab]
        if n == 0:
            continue
        plan[lab] = order_ranks(n, probs)
        for lo, hi, _ in plan[lab]:
            wanted[(i, lo)] = None
            wanted[(i, hi)] = None

    search = {(i, rank - lows[i]): None for i, rank in wanted if 0 <= rank - lows[i] < finite[labels[i]]}
    if search:
        _select_order_statistics(base, finite, labels, search)
    for i, rank in wanted:
        wanted[i, rank] = search.get((i, rank - lows[i]), -math.inf if rank < lows[i] else math.inf)
    numbers.unpersist()

    out: dict[str, list[float | None]] = {}
    for i, lab in enumerate(labels):
        if lab not in plan:
            out[lab] = [None] * len(probs)
            continue
        vals = []
        for lo, hi, w in plan[lab]:
            a, b = wanted[(i, lo)], wanted[(i, hi)]
            vals.append(a + (b - a) * w if w and a != b else a)
        out[lab] = vals
    return out


def exact_median(df: DataFrame, series: Mapping[str, Column]) -> dict[str, float | None]:
    return {k: v[0] for k, v in exact_quantiles(df, series, [0.5]).items()}


def _select_order_statistics(base: DataFrame, ns: dict[str, int], labels: list[str],
                             wanted: dict[tuple[int, int], float | None]) -> None:
    keys = sorted(wanted)
    # 1. bracket every wanted rank with a sketch: one sketch per series over the unpivoted
    #    values (a wide aggregate of many sketches defeats code generation), each answering
    #    the union of the bracket probabilities
    bounds = {}
    for i, r in keys:
        n = ns[labels[i]]
        slack = 3.0 * n / SKETCH_ACCURACY + 1.0
        bounds[(i, r)] = (max(0.0, (r - slack) / max(n - 1, 1)), min(1.0, (r + slack) / max(n - 1, 1)))
    probs = sorted({p for pair in bounds.values() for p in pair})
    series = sorted({i for i, _ in keys})
    long = base.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"v{i}").alias("v"))
                                          for i in series])).alias("e")).select("e.i", "e.v")
    sketch = {row["i"]: row["q"] for row in long.where(F.col("v").isNotNull()).groupBy("i")
              .agg(F.percentile_approx("v", probs, SKETCH_ACCURACY).alias("q")).collect()}
    at = {p: k for k, p in enumerate(probs)}
    state = {}
    for key in keys:
        p_lo, p_hi = bounds[key]
        q = sketch[key[0]]
        state[key] = {"lo": float(q[at[p_lo]]), "hi": float(q[at[p_hi]])}

    pending = list(keys)
    while pending:
        # 2. count values below and inside each bracket
        agg_exprs = []
        for t, (i, r) in enumerate(pending):
            v = F.col(f"v{i}")
            s = state[(i, r)]
            agg_exprs.append(F.count_if(v < F.lit(s["lo"])).alias(f"below{t}"))
            inside = (v >= F.lit(s["lo"])) & (v <= F.lit(s["hi"]))
            agg_exprs.append(F.count_if(inside).alias(f"band{t}"))
            agg_exprs.append(F.min(F.when(inside, v)).alias(f"least{t}"))
            agg_exprs.append(F.max(F.when(inside, v)).alias(f"most{t}"))
        row = base.agg(*agg_exprs).first()
        small, wide = [], []
        for t, key in enumerate(pending):
            s = state[key]
            s["below"] = int(row[f"below{t}"])
            s["band"] = int(row[f"band{t}"])
            rank = key[1]
            if not (s["below"] <= rank < s["below"] + s["band"]):
                # the sketch bracket missed (should not happen): widen to the whole range
                s["lo"], s["hi"] = -math.inf, math.inf
                wide.append(key)
                continue
            # the bracket shrinks to the values it holds, so a single repeated value settles it
            s["lo"], s["hi"] = float(row[f"least{t}"]), float(row[f"most{t}"])
            if s["lo"] == s["hi"]:
                wanted[key] = s["lo"]
            elif s["band"] <= BRACKET_LIMIT:
                small.append(key)
            else:
                wide.append(key)
        if small:
            _resolve_small_brackets(base, small, state, wanted)
        if wide:
            _narrow_brackets(base, wide, state)
        pending = wide


def _resolve_small_brackets(base: DataFrame, keys, state, wanted) -> None:
    members = []
    for t, (i, r) in enumerate(keys):
        v = F.col(f"v{i}")
        s = state[(i, r)]
        members.append(F.when((v >= F.lit(s["lo"])) & (v <= F.lit(s["hi"])),
                              F.struct(F.lit(t).alias("t"), v.alias("v"))))
    rows = (
        base.select(F.explode(F.array(*members)).alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy(F.col("m.t").alias("t"), F.col("m.v").alias("v"))
        .count()
        .collect()
    )
    by_target: dict[int, list[tuple[float, int]]] = {}
    for row in rows:
        by_target.setdefault(row["t"], []).append((row["v"], row["count"]))
    for t, key in enumerate(keys):
        offset = key[1] - state[key]["below"]
        acc = 0
        for v, c in sorted(by_target.get(t, [])):
            acc += c
            if acc > offset:
                wanted[key] = float(v)
                break


def _narrow_brackets(base: DataFrame, keys, state) -> None:
    # bound infinite brackets by the observed range first
    for key in keys:
        s = state[key]
        if math.isinf(s["lo"]) or math.isinf(s["hi"]):
            i = key[0]
            mm = base.agg(F.min(f"v{i}"), F.max(f"v{i}")).first()
            s["lo"], s["hi"], s["below"] = float(mm[0]), float(mm[1]), 0
    members = []
    for t, (i, r) in enumerate(keys):
        v = F.col(f"v{i}")
        s = state[(i, r)]
        width = (s["hi"] - s["lo"]) / NARROW_BUCKETS
        bucket = F.least(F.floor((v - F.lit(s["lo"])) / F.lit(width)), F.lit(NARROW_BUCKETS - 1))
        members.append(F.when((v >= F.lit(s["lo"])) & (v <= F.lit(s["hi"])),
                              F.struct(F.lit(t).alias("t"), bucket.cast("int").alias("b"))))
    rows = (
        base.select(F.explode(F.array(*members)).alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy(F.col("m.t").alias("t"), F.col("m.b").alias("b"))
        .count()
        .collect()
    )
    by_target: dict[int, list[tuple[int, int]]] = {}
    for row in rows:
        by_target.setdefault(row["t"], []).append((row["b"], row["count"]))
    for t, key in enumerate(keys):
        s = state[key]
        width = (s["hi"] - s["lo"]) / NARROW_BUCKETS
        offset = key[1] - s["below"]
        acc = 0
        for b, c in sorted(by_target.get(t, [])):
            if acc + c > offset:
                new_lo = s["lo"] + b * width
                new_hi = s["lo"] + (b + 1) * width if b < NARROW_BUCKETS - 1 else s["hi"]
                # floating edges: widen by one ulp-ish step so no value is lost
                s["lo"] = np.nextafter(new_lo, -np.inf) if b > 0 else s["lo"]
                s["hi"] = np.nextafter(new_hi, np.inf) if b < NARROW_BUCKETS - 1 else s["hi"]
                break
            acc += c
        # 'below' is recounted in the next counting pass


def cumulative_by_value(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                        weight_cols: Sequence[str], rows_per_range: int = 1_000_000) -> DataFrame:
    """Add inclusive running sums ``cum_<w>`` of weights over values sorted within each group,
    plus ``next_value``, the next larger distinct value of the group (NULL for the largest).

    ``counts`` has one row per group and distinct value. Groups with more values than
    ``rows_per_range`` are split into value ranges so no window partition grows with the data.
    """
    group_cols = list(group_cols)
    n_rows = counts.count()
    n_ranges = max(1, math.ceil(n_rows / rows_per_range))
    if n_ranges == 1:
        w = Window.partitionBy(*group_cols).orderBy(value_col)
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return counts.select(
            "*",
            *[F.sum(c).over(run).alias(f"cum_{c}") for c in weight_cols],
            F.lead(value_col).over(w).alias("next_value"),
        )

    probs = [k / n_ranges for k in range(1, n_ranges)]
    bounds = counts.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, probs, 10_000).alias("_bounds")
    )
    ranged = counts.join(F.broadcast(bounds), group_cols, "left").withColumn(
        "_range", F.expr(f"size(filter(_bounds, b -> b < `{value_col}`))")
    ).drop("_bounds")
    totals = ranged.groupBy(*group_cols, "_range").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in weight_cols], F.min(value_col).alias("_range_min")
    )
    wr = Window.partitionBy(*group_cols).orderBy("_range")
    offsets = totals.select(
        *group_cols, "_range",
        *[(F.sum(f"_tot_{c}").over(wr.rowsBetween(Window.unboundedPreceding, Window.currentRow))
           - F.col(f"_tot_{c}")).alias(f"_off_{c}") for c in weight_cols],
        F.lead("_range_min").over(wr).alias("_next_range_min"),
    )
    w = Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(F.broadcast(offsets), [*group_cols, "_range"], "left")
    return joined.select(
        *counts.columns,
        *[(F.sum(c).over(run) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in weight_cols],
        F.coalesce(F.lead(value_col).over(w), F.col("_next_range_min")).alias("next_value"),
    )


# ---------------------------------------------------------------------------
# p-values on the driver


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution, the regularised upper gamma Q(dof/2, x/2)."""
    if x is None or math.isnan(x):
        return float("nan")
    if math.isinf(x):
        return 0.0
    if dof <= 0:
        return float("nan")
    return _gamma_q(dof / 2.0, x / 2.0)


def _gamma_q(a: float, x: float) -> float:
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        # series for the lower gamma P, then Q = 1 - P
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        p = total * math.exp(-x + a * math.log(x) - math.lgamma(a))
        return max(0.0, 1.0 - p)
    # continued fraction (modified Lentz) for Q
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h * math.exp(-x + a * math.log(x) - math.lgamma(a))


def kolmogorov_sf(z: float) -> float:
    """Upper tail of the limiting Kolmogorov distribution."""
    if z <= 0:
        return 1.0
    if z < 0.27:
        return 1.0
    total = 0.0
    for k in range(1, 200):
        term = (-1) ** (k - 1) * math.exp(-2.0 * k * k * z * z)
        total += term
        if abs(term) < 1e-17:
            break
    return min(1.0, max(0.0, 2.0 * total))


def ks_2samp_pvalue(d: float, m: int, n: int, exact_limit: int = 10_000) -> float:
    """Two-sided p-value of the two-sample Kolmogorov-Smirnov statistic ``d``.

    Exact lattice-path probability when both samples have at most ``exact_limit``
    values, otherwise the asymptotic distribution with a finite-sample correction.
    """
    if m == 0 or n == 0:
        return float("nan")
    if max(m, n) <= exact_limit:
        return _ks_exact_two_sided(d, m, n)
    en = m * n / (m + n)
    s = math.sqrt(en)
    return kolmogorov_sf((s + 0.12 + 0.11 / s) * d)


def _ks_exact_two_sided(d: float, m: int, n: int) -> float:
    g = math.gcd(m, n)
    lcm = (m // g) * n
    h = int(round(d * lcm))
    if h == 0:
        return 1.0
    # a path point (i, j) is inside while |i*n - j*m| < h*g
    limit = h * g
    total = m + n
    prev = np.array([1.0])  # diagonal s = 0 holds (0, 0)
    prev_i0 = 0
    for s in range(1, total + 1):
        i_lo = max(0, s - n)
        i_hi = min(m, s)
        i = np.arange(i_lo, i_hi + 1)
        j = s - i
        cur = np.zeros(len(i))
        remaining = total - s + 1
        # from (i-1, j): an i-step taken with probability (m - (i-1)) / remaining
        src = i - 1 - prev_i0
        ok = (src >= 0) & (src < len(prev))
        cur[ok] += prev[src[ok]] * (m - (i[ok] - 1)) / remaining
        # from (i, j-1): a j-step taken with probability (n - (j-1)) / remaining
        src = i - prev_i0
        ok = (src >= 0) & (src < len(prev))
        cur[ok] += prev[src[ok]] * (n - (j[ok] - 1)) / remaining
        cur[np.abs(i * n - j * m) >= limit] = 0.0
        prev, prev_i0 = cur, i_lo
    inside = float(prev[-1]) if len(prev) else 0.0
    return min(1.0, max(0.0, 1.0 - inside))
