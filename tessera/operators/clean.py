"""Cleaning: sentinels, type coercion, sparse and metadata columns, imputation, duplicates.

Every decision is *fit* with one aggregate over the table and *applied* with one
projection, and each returns its decision table so callers can report it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.stats import bit_words, exact_median
from tessera.functions.text import (
    MISSING_TOKENS,
    col_of,
    is_finite,
    is_number,
    null_if_tokens,
    to_number,
)
from tessera.operators.profile import value_counts

UNKNOWN_TEXT = "unknown"

#: Combinations of missing columns that chained imputation keeps sums for.
MAX_PATTERNS = 20_000


def coerce_decisions(df: DataFrame, protect: Sequence[str] = ()) -> DataFrame:
    """Per text column: present and numeric counts, and whether it becomes DOUBLE.

    A column converts when strictly more than half of its non-null values are number
    literals and it is not protected.
    """
    spark = df.sparkSession
    txt = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not txt:
        return spark.createDataFrame([], "column_name string, protected boolean, n_present bigint, "
                                         "n_numbers bigint, converted boolean")
    st = df.agg(*[F.count(col_of(c)).alias(f"p{i}") for i, c in enumerate(txt)],
                *[F.count_if(is_number(c)).alias(f"q{i}") for i, c in enumerate(txt)]).first()
    rows = []
    for i, c in enumerate(txt):
        p, q = int(st[f"p{i}"]), int(st[f"q{i}"])
        rows.append((c, c in protect, p, q, (c not in protect) and q > 0.5 * p))
    return spark.createDataFrame(rows, "column_name string, protected boolean, n_present bigint, "
                                       "n_numbers bigint, converted boolean")


def apply_coercion(df: DataFrame, converted: Sequence[str]) -> DataFrame:
    conv = set(converted)
    return df.select(*[(to_number(c) if c in conv else col_of(c)).alias(c) for c in df.columns])


def missing_share_decisions(df: DataFrame, threshold: float = 0.5, protect: Sequence[str] = ()) -> DataFrame:
    """Per column: NULL share over all rows, dropped when strictly above ``threshold``.

    NaN counts as missing in floating columns.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}

    def miss(c):
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            return col_of(c).isNull() | F.isnan(col_of(c))
        return col_of(c).isNull()

    st = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(miss(c)).alias(f"m{i}") for i, c in enumerate(df.columns)]).first()
    n = int(st["n"])
    rows = []
    for i, c in enumerate(df.columns):
        share = int(st[f"m{i}"]) / n if n else 0.0
        rows.append((c, share, (c not in protect) and share > threshold))
    return spark.createDataFrame(rows, "column_name string, missing_share double, dropped boolean")


def pattern_decisions(columns: Sequence[str], patterns: Sequence[str]) -> list[tuple[str, bool, str | None]]:
    """Per column: dropped when its name contains a pattern, case ignored; the first such pattern."""
    out = []
    for c in columns:
        hit = next((p for p in patterns if p.lower() in c.lower()), None)
        out.append((c, hit is not None, hit))
    return out


def drop_pattern_columns(df: DataFrame, patterns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    dropped = [c for c, d, _ in pattern_decisions(df.columns, patterns) if d]
    return df.drop(*dropped), dropped


def _missing_value(c: str, dtype: T.DataType):
    col = col_of(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def fill_values(df: DataFrame, protect: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Per column with a gap: n_filled, the exact median (numbers) or the mode (text).

    The mode is the most frequent present value, smallest in code-point order on ties,
    or ``unknown`` when the column has no value. NaN is missing in floating columns.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in (columns or df.columns) if c not in protect]
    num = [c for c in cols if isinstance(types[c], T.NumericType)]
    txt = [c for c in cols if isinstance(types[c], T.StringType)]
    st = df.agg(*[F.count_if(_missing_value(c, types[c])).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    gaps = {c: int(st[f"m{i}"]) for i, c in enumerate(cols)}
    num_gap = [c for c in num if gaps[c]]
    txt_gap = [c for c in txt if gaps[c]]
    medians = exact_median(df, {c: F.when(~_missing_value(c, types[c]), col_of(c).cast("double")) for c in num_gap})
    modes = {}
    if txt_gap:
        vc = value_counts(df, txt_gap)
        best = vc.groupBy("column_name").agg(
            F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("mode")).collect()
        modes = {r["column_name"]: r["mode"] for r in best}
    rows = [(c, gaps[c], medians.get(c), None) for c in num_gap]
    rows += [(c, gaps[c], None, modes.get(c, UNKNOWN_TEXT)) for c in txt_gap]
    return spark.createDataFrame(rows, "column_name string, n_filled bigint, fill_number double, fill_text string")


def apply_fill(df: DataFrame, fills: DataFrame | list) -> DataFrame:
    rows = fills.collect() if isinstance(fills, DataFrame) else fills
    spec = {r["column_name"]: r for r in rows}
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        r = spec.get(c)
        if r is None:
            out.append(col_of(c))
        elif r["fill_text"] is not None:
            out.append(F.coalesce(col_of(c), F.lit(r["fill_text"])).alias(c))
        elif r["fill_number"] is not None:
            filled = F.when(_missing_value(c, types[c]), F.lit(r["fill_number"])).otherwise(col_of(c).cast("double"))
            out.append(filled.cast(types[c]).alias(c))
        else:
            out.append(col_of(c))
    return df.select(*out)


def impute_median_mode(df: DataFrame, protect: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    fills = fill_values(df, protect)
    return apply_fill(df, fills), fills


def approx_fill_values(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per numeric column with a gap: n_filled and a sketch median, one pass, no selection."""
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        miss = _missing_value(c, types[c])
        aggs += [F.count_if(miss).alias(f"m{i}"),
                 F.percentile_approx(F.when(~miss, col_of(c).cast("double")), 0.5, accuracy).alias(f"q{i}")]
    st = df.agg(*aggs).first()
    rows = [(c, int(st[f"m{i}"]), float(st[f"q{i}"]) if st[f"q{i}"] is not None else None)
            for i, c in enumerate(columns) if int(st[f"m{i}"])]
    return spark.createDataFrame(rows, "column_name string, n_filled bigint, fill_value double")


def impute_iterative(df: DataFrame, columns: Sequence[str] | None = None, max_rounds: int = 10,
                     tol: float = 1e-3, ridge: float = 1e-6) -> tuple[DataFrame, list[dict]]:
    """Chained-regression imputation of numeric gaps.

    Gaps start at their column's mean. Each round takes the columns with gaps in turn, those with the fewest
    first, regresses the column on all others over the rows that have it, and fills its gaps by the prediction;
    the next column already uses the values just filled. Rounds end when no column's gaps move by ``tol`` of its
    standard deviation (root mean square), or after ``max_rounds``. Text columns are untouched.

    Rows that miss the same columns share one rule: each of their gaps is a linear function of what they have. One
    scan sums the products of their present values per such pattern; the chain then runs on these sums, and the
    final rules fill the table in one projection. Columns without any value stay empty. Infinite values count as
    gaps in the regressions and stay in the table. A fill of a whole-number column is rounded.

    Returns the filled table and, per round, the largest move and the coefficients on standardised values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    candidates = list(columns or [c for c in df.columns if isinstance(types[c], T.NumericType)])
    value = {c: col_of(c).cast("double") for c in candidates}
    present = {c: F.when(is_finite(value[c]), value[c]) for c in candidates}
    st = df.agg(*[f(present[c]).alias(f"{k}{i}") for i, c in enumerate(candidates)
                  for k, f in (("n", F.count), ("a", F.avg), ("s", F.stddev_pop))]).first()
    known = [(c, st[f"a{i}"], st[f"s{i}"] or 1.0) for i, c in enumerate(candidates) if st[f"n{i}"]]
    cols, p = [c for c, *_ in known], len(known)
    if not cols:
        return df, []
    scaled = [F.coalesce((present[c] - F.lit(mean)) / F.lit(sd), F.lit(0.0)) for c, mean, sd in known]
    words = [w.alias(f"_w{k}") for k, w in enumerate(bit_words([present[c].isNull() for c in cols]))]
    terms = [F.lit(1.0), *(F.col(f"_z{i}") for i in range(p))]
    upper = [(a, b) for a in range(p + 1) for b in range(a, p + 1)]
    found = df.select(*words, *[z.alias(f"_z{i}") for i, z in enumerate(scaled)]).groupBy(*[f"_w{k}" for k in range(len(words))]).agg(
        *[F.sum(terms[a] * terms[b]).alias(f"s{a}_{b}") for a, b in upper]).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of missing columns; impute fewer columns together")

    patterns = []  # (words, absent columns, sums of products, rule of every term over the present ones)
    for row in sorted(found, key=lambda r: tuple(r[f"_w{k}"] for k in range(len(words)))):
        absent = [i for i in range(p) if row[f"_w{i // 62}"] >> i % 62 & 1]
        sums = np.zeros((p + 1, p + 1))
        for a, b in upper:
            sums[a, b] = sums[b, a] = row[f"s{a}_{b}"]
        rule = np.eye(p + 1)
        rule[[i + 1 for i in absent]] = 0.0
        patterns.append(([row[f"_w{k}"] for k in range(len(words))], absent, sums, rule))
    gaps = {j: sum(s[0, 0] for _, absent, s, _ in patterns if j in absent) for j in range(p)}
    history = []
    for number in range(1, max_rounds + 1):
        moves, coefficients = [0.0], {}
        for j in sorted((j for j in gaps if gaps[j]), key=lambda j: (gaps[j], j)):
            others = [k for k in range(p + 1) if k != j + 1]
            total = sum(rule @ sums @ rule.T for _, absent, sums, rule in patterns if j not in absent)
            penalty = ridge * total[0, 0] * np.diag([0.0] + [1.0] * (p - 1))
            beta = np.linalg.lstsq(total[np.ix_(others, others)] + penalty, total[others, j + 1], rcond=None)[0]
            moved = 0.0
            for _, absent, sums, rule in patterns:
                if j in absent:
                    new = beta @ rule[others]
                    moved += (new - rule[j + 1]) @ sums @ (new - rule[j + 1])
                    rule[j + 1] = new
            moves.append(math.sqrt(max(0.0, moved) / gaps[j]))
            coefficients[cols[j]] = beta.tolist()
        if not coefficients:
            break
        history.append({"round": number, "max_change": max(moves), "coefficients": coefficients})
        if max(moves) < tol:
            break
    if not history:
        return df, history

    filled = [j for j in gaps if gaps[j]]
    schema = ", ".join([f"_w{k} bigint" for k in range(len(words))] + [f"_rule{j} array<double>" for j in filled])
    rules = df.sparkSession.createDataFrame(
        [(*key, *(rule[j + 1].tolist() if j in absent else None for j in filled)) for key, absent, _, rule in patterns], schema)
    joined = df.select("*", *words).join(F.broadcast(rules), [f"_w{k}" for k in range(len(words))], "left")  # MAX_PATTERNS rows at most
    out = []
    for c in df.columns:
        if c not in cols or (j := cols.index(c)) not in filled:
            out.append(col_of(c))
            continue
        fill = F.col(f"_rule{j}")[0]
        for i in range(p):
            if i != j:
                fill = fill + F.col(f"_rule{j}")[i + 1] * scaled[i]
        fill = F.lit(known[j][1]) + F.lit(known[j][2]) * fill
        fill = F.round(fill) if isinstance(types[c], T.IntegralType) else fill
        out.append(F.when(_missing_value(c, types[c]), fill.cast(types[c])).otherwise(col_of(c)).alias(c))
    return joined.select(*out), history


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None, order_by: str | None = None) -> DataFrame:
    """One row per equal row, or per ``subset`` value keeping the least ``order_by``.

    NULL equals NULL. With a subset, the first row is chosen by an aggregate of the
    smallest ``(order_by, row)`` struct, which Spark pre-aggregates on each partition,
    so a key that holds a large share of the rows never lands whole in one task.
    """
    if not subset:
        return df.distinct()
    if order_by is None:
        raise ValueError("deduplicate on a subset needs order_by: rows carry no order of their own")
    rest = [c for c in df.columns if c not in subset and c != order_by]
    picked = df.groupBy(*[col_of(c) for c in subset]).agg(
        F.min(F.struct(col_of(order_by).alias("_o"), *[col_of(c).alias(f"_r{i}") for i, c in enumerate(rest)])).alias("_first"))
    mapping = {c: F.col(f"_first._r{i}") for i, c in enumerate(rest)}
    mapping[order_by] = F.col("_first._o")
    return picked.select(*[(col_of(c) if c in subset else mapping[c]).alias(c) for c in df.columns])


@dataclass
class CleaningRules:
    """Cleaning parameters of a recipe."""

    sentinels: Sequence[str] = MISSING_TOKENS
    protect: Sequence[str] = ()
    drop_patterns: Sequence[str] = ()
    missing_threshold: float = 0.5
    impute: str = "median"
    duplicates_subset: Sequence[str] | None = None
    order_by: str | None = None
    coerce: bool = True


def _first_decisions(df: DataFrame, rules: CleaningRules) -> tuple[int, list[str], list[str]]:
    """Rows, columns that become numbers and columns that are mostly missing, from one aggregate.

    Text that is no number goes missing when its column is converted, so both decisions follow from the
    counts of present values and of numbers.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in df.columns if isinstance(types[c], T.StringType)]
    st = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(~_missing_value(c, types[c])).alias(f"p{i}") for i, c in enumerate(df.columns)],
                *[F.count_if(is_number(c)).alias(f"q{i}") for i, c in enumerate(df.columns) if rules.coerce and c in text]).first()
    n, converted, sparse = int(st["n"]), [], []
    for i, c in enumerate(df.columns):
        present = st[f"p{i}"]
        if rules.coerce and c in text and c not in rules.protect and st[f"q{i}"] > 0.5 * present:
            converted.append(c)
            present = st[f"q{i}"]
        if c not in rules.protect and n and (n - present) / n > rules.missing_threshold:
            sparse.append(c)
    return n, converted, sparse


def clean_table(df: DataFrame, rules: CleaningRules) -> tuple[DataFrame, dict]:
    """Sentinels -> coercion -> sparse columns -> metadata columns -> imputation -> duplicates.

    Protected columns keep their values (they still pass sentinel replacement). Returns
    the cleaned table and a report of shapes and dropped columns.
    """
    if rules.impute not in ("median", "iterative"):
        raise ValueError(f"unknown imputation strategy {rules.impute!r}")
    columns_in = len(df.columns)
    step = df.select(*[(null_if_tokens(f.name, rules.sentinels) if isinstance(f.dataType, T.StringType)
                        else col_of(f.name)).alias(f.name) for f in df.schema.fields])
    rows_in, converted, sparse = _first_decisions(step, rules)
    step = apply_coercion(step, converted).drop(*sparse)
    step, pattern_dropped = drop_pattern_columns(step, rules.drop_patterns)
    if rules.impute == "median":
        step, _ = impute_median_mode(step, rules.protect)
    else:
        num = [f.name for f in step.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in rules.protect]
        step, _ = impute_iterative(step, num)
        txt_fill = fill_values(step, rules.protect, [f.name for f in step.schema.fields if isinstance(f.dataType, T.StringType)])
        step = apply_fill(step, txt_fill)
    step = deduplicate(step, rules.duplicates_subset, rules.order_by)
    report = {
        "rows_in": rows_in, "columns_in": columns_in,
        "converted_columns": converted,
        "dropped_columns": sorted(set(sparse) | set(pattern_dropped)),
        "columns_out": len(step.columns),
    }
    return step, report
