"""Profiling reports as tidy tables.

Per-column statistics are computed for all columns in one aggregate, or from one
unpivoted value-count table ``(column_name, value, n)`` whose partial aggregation
absorbs hot values before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.stats import bit_words, cumulative_by_value, exact_quantiles
from tessera.functions.text import CSV_NA_TOKENS, col_of

# Approximate distinct counts at or below this size are replaced by exact counts.
EXACT_DISTINCT_BELOW = 2_000
# Rows whose pairs of values are counted together in a task.
ROWS_COUNTED_AT_ONCE = 200_000


def unpivot_values(df: DataFrame, cols: Sequence[str], as_string: bool = True) -> DataFrame:
    """Long ``(column_name, value)`` rows, one per input row and column."""
    entries = [F.struct(F.lit(c).alias("column_name"),
                        (col_of(c).cast("string") if as_string else col_of(c)).alias("value"))
               for c in cols]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.value")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` over non-null values."""
    return (unpivot_values(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, missing and distinct counts and shares, flags and whole-row duplicates."""
    spark = df.sparkSession
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"),
                   *[F.count_if(col_of(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n_rows = int(stats["n_rows"])
    distinct = {r["column_name"]: int(r["n_distinct"]) for r in
                value_counts(df, cols).groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")).collect()}
    n_dup = n_rows - df.distinct().count()
    rows = []
    for i, f in enumerate(df.schema.fields):
        n_missing = int(stats[f"m{i}"])
        nd = distinct.get(f.name, 0)
        rows.append((f.name, f.dataType.simpleString().upper(), n_rows, n_missing,
                     n_missing / n_rows if n_rows else None, nd, nd / n_rows if n_rows else None,
                     nd <= 1, nd == n_rows, n_dup))
    return spark.createDataFrame(rows, "column_name string, data_type string, n_rows bigint, n_missing bigint, "
                                       "missing_share double, n_distinct bigint, distinct_share double, "
                                       "is_constant boolean, is_unique boolean, n_duplicate_rows bigint")


def approx_profile_columns(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row and null counts with sketch-based distinct counts.

    The sketches are grouped by column over the unpivoted ``(column_name, value)`` rows:
    every task folds its rows into one small sketch per column and only the sketches are
    shuffled (one wide aggregate holding a sketch per column would not fit whole-stage
    code generation). Columns whose estimate is small are recounted exactly, which costs
    little because their value-count table is small.
    """
    spark = df.sparkSession
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"),
                   *[F.count_if(col_of(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    sketches = (unpivot_values(df, cols).groupBy("column_name")
                .agg(F.approx_count_distinct("value", rsd).alias("d")).collect())
    approx = {c: 0 for c in cols}
    approx.update({r["column_name"]: int(r["d"]) for r in sketches})
    small = [c for c in cols if approx[c] <= EXACT_DISTINCT_BELOW]
    if small:
        exact = value_counts(df, small).groupBy("column_name").agg(F.count(F.lit(1)).alias("nd")).collect()
        approx.update({c: 0 for c in small})
        approx.update({r["column_name"]: int(r["nd"]) for r in exact})
    rows = [(c, int(stats["n_rows"]), int(stats[f"m{i}"]), approx[c]) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "column_name string, n_rows bigint, n_missing bigint, approx_distinct bigint")


def _present(c: str) -> Column:
    v = col_of(c).cast("double")
    return F.when(~F.isnan(v), v)


def profile_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Moments, exact quantiles, spread, shape and zero/negative/infinite counts per column."""
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        v = _present(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"), F.var_pop(v).alias(f"m2{i}"),
                 F.skewness(v).alias(f"sk{i}"), F.kurtosis(v).alias(f"ku{i}"),
                 F.count_if(v == 0).alias(f"z{i}"), F.count_if(v < 0).alias(f"neg{i}"),
                 F.count_if(F.abs(v) == F.lit(float("inf"))).alias(f"inf{i}")]
    st = df.agg(*aggs).first()
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = exact_quantiles(df, {c: _present(c) for c in cols}, probs)
    med = {c: q[c][2] for c in cols}
    mad = exact_quantiles(df, {c: F.abs(_present(c) - F.lit(med[c])) for c in cols if med[c] is not None}, [0.5])
    rows = []
    for i, c in enumerate(cols):
        n = int(st[f"n{i}"])
        m2 = st[f"m2{i}"]
        g1, g2 = st[f"sk{i}"], st[f"ku{i}"]
        skew = kurt = None
        if n > 2 and m2 and g1 is not None and not math.isnan(g1):
            skew = g1 * math.sqrt(n * (n - 1)) / (n - 2)
        if n > 3 and m2 and g2 is not None and not math.isnan(g2):
            kurt = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
        qs = q[c]
        iqr = qs[3] - qs[1] if qs[3] is not None else None
        rows.append((c, n, st[f"mean{i}"], st[f"std{i}"], st[f"min{i}"], st[f"max{i}"], *qs, iqr,
                     mad.get(c, [None])[0], skew, kurt, int(st[f"z{i}"]), int(st[f"neg{i}"]), int(st[f"inf{i}"])))
    schema = ("column_name string, n bigint, mean double, std double, min double, max double, p05 double, "
              "p25 double, p50 double, p75 double, p95 double, iqr double, mad double, skewness double, "
              "kurtosis double, n_zero bigint, n_negative bigint, n_infinite bigint")
    return spark.createDataFrame(rows, schema)


def profile_categorical(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """Top ``k`` values per text column, with distinct count, chi-square against uniform and lengths.

    The top-k filter over a window lets Spark keep only ``k`` rows per column and
    partition before the shuffle (window group limit).
    """
    counts = value_counts(df, cols)
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("n").alias("total"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("sum_sq"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        F.sum(F.length("value") * F.col("n")).alias("len_sum"),
    )
    e = F.col("total") / F.col("n_distinct")
    return top.join(per_col, "column_name").select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("n").cast("bigint").alias("n"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        (F.col("sum_sq") / e - F.col("total")).alias("chi_square"),
        F.col("min_length").cast("int").alias("min_length"), F.col("max_length").cast("int").alias("max_length"),
        (F.col("len_sum") / F.col("total")).alias("mean_length"),
    )


def _finite(c: str) -> Column:
    v = col_of(c).cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def histogram_edges(df: DataFrame, cols: Sequence[str], bins: int = 10) -> dict[str, tuple[float, float, float] | None]:
    """Per column ``(min, max, width)`` over finite values, or None when it has none."""
    st = df.agg(*[F.min(_finite(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                *[F.max(_finite(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        lo, hi = st[f"lo{i}"], st[f"hi{i}"]
        out[c] = None if lo is None else (float(lo), float(hi), (float(hi) - float(lo)) / bins)
    return out


def bin_of(c: str, edge: tuple[float, float, float], bins: int = 10) -> Column:
    """Bin 1..bins of a finite value; the maximum falls in the last bin."""
    lo, _, width = edge
    v = _finite(c)
    if width == 0:
        return F.when(v.isNotNull(), F.lit(1))
    raw = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1
    return F.when(v.isNotNull(), F.least(raw, F.lit(bins)))


def profile_histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    spark = df.sparkSession
    edges = histogram_edges(df, cols, bins)
    used = [c for c in cols if edges[c] is not None]
    entries = [F.struct(F.lit(c).alias("column_name"), bin_of(c, edges[c], bins).alias("bin")) for c in used]
    counts = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
              .where(F.col("bin").isNotNull()).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = []
    for c in used:
        lo, hi, width = edges[c]
        for b in range(1, bins + 1):
            upper = hi if b == bins else lo + b * width
            grid.append((c, b, lo + (b - 1) * width, upper))
    grid_df = spark.createDataFrame(grid, "column_name string, bin int, lower double, upper double")
    return grid_df.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def profile_interactions(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts on a bins x bins grid for every pair of numeric columns (non-empty cells)."""
    edges = histogram_edges(df, cols, bins)
    used = sorted(c for c in cols if edges[c] is not None)
    entries = []
    for a, b in combinations(used, 2):
        ba, bb = bin_of(a, edges[a], bins), bin_of(b, edges[b], bins)
        entries.append(F.when(ba.isNotNull() & bb.isNotNull(), F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), ba.alias("bin_a"), bb.alias("bin_b"))))
    return (df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
            .groupBy("column_a", "column_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n")))


def _pearson_from_sums(n, sx, sy, sxx, syy, sxy) -> Column:
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    return F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


def pair_counts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """How often two values meet in a row, ``(column_a, column_b, x, y, n)``, for pairs of columns taken as text.

    Rows are counted where they are read, on value numbers, so that no row is copied for every pair.
    """
    cols = sorted({c for pair in pairs for c in pair})
    at = [(a, b, cols.index(a), cols.index(b)) for a, b in pairs]

    def count(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [c.combine_chunks().dictionary_encode() for c in pa.Table.from_batches(batches).columns]
        numbers = [c.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns]
        for a, b, i, j in at:
            width = len(columns[j].dictionary)
            key = (numbers[i] * width + numbers[j])[(numbers[i] >= 0) & (numbers[j] >= 0)]
            if len(columns[i].dictionary) * width <= 4 * len(key):
                n = np.bincount(key)
                key = np.flatnonzero(n)
                n = n[key]
            else:
                key, n = np.unique(key, return_counts=True)
            if len(key):
                yield pa.RecordBatch.from_arrays([pa.array([a] * len(key)), pa.array([b] * len(key)), columns[i].dictionary.take(pa.array(key // width)),
                                                  columns[j].dictionary.take(pa.array(key % width)), pa.array(n)], ["column_a", "column_b", "x", "y", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= ROWS_COUNTED_AT_ONCE:
                yield from count(held)
                held, rows = [], 0
        if rows:
            yield from count(held)

    return (df.select(*[col_of(c).cast("string").alias(f"c{i}") for i, c in enumerate(cols)])
            .mapInArrow(run, "column_a string, column_b string, x string, y string, n bigint")
            .groupBy("column_a", "column_b", "x", "y").agg(F.sum("n").alias("n")))


def profile_correlations(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Pearson and Spearman for numeric pairs, Cramér's V for text pairs, pairwise-complete rows."""
    parts = []
    num_pairs = list(combinations(sorted(numeric), 2))
    if num_pairs:
        vals = df.select(*[_present(c).alias(c) for c in numeric])
        # joint value counts per pair: the only row-level shuffle
        entries = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).alias("x"), F.col(b).alias("y")))
            for a, b in num_pairs]
        joint = (vals.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
                 .groupBy("column_a", "column_b", "x", "y").agg(F.count(F.lit(1)).alias("w"))).persist()
        pearson = joint.groupBy("column_a", "column_b").agg(
            F.sum("w").alias("n"), F.sum(F.col("w") * F.col("x")).alias("sx"), F.sum(F.col("w") * F.col("y")).alias("sy"),
            F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("w") * F.col("y") * F.col("y")).alias("syy"),
            F.sum(F.col("w") * F.col("x") * F.col("y")).alias("sxy"),
            ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))  # rounding can't hide a constant side
        value = _pearson_from_sums(F.col("n"), F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy"))
        parts.append(pearson.select("column_a", "column_b", F.lit("pearson").alias("method"), F.when(F.col("varies"), value).alias("value")))
        # average ranks of each side within the pair's rows
        margins = joint.select("column_a", "column_b", F.lit("x").alias("side"), F.col("x").alias("v"), "w").unionByName(
            joint.select("column_a", "column_b", F.lit("y").alias("side"), F.col("y").alias("v"), "w"))
        margins = margins.groupBy("column_a", "column_b", "side", "v").agg(F.sum("w").alias("c"))
        ranked = cumulative_by_value(margins, ["column_a", "column_b", "side"], "v", ["c"])
        ranks = ranked.select("column_a", "column_b", "side", "v",
                              (F.col("cum_c") - (F.col("c") - 1) / 2.0).alias("r"))
        rx = ranks.where(F.col("side") == "x").select("column_a", "column_b", F.col("v").alias("x"), F.col("r").alias("rx"))
        ry = ranks.where(F.col("side") == "y").select("column_a", "column_b", F.col("v").alias("y"), F.col("r").alias("ry"))
        rj = joint.join(rx, ["column_a", "column_b", "x"]).join(ry, ["column_a", "column_b", "y"])
        spear = rj.groupBy("column_a", "column_b").agg(
            F.sum("w").alias("n"), F.sum(F.col("w") * F.col("rx")).alias("sx"), F.sum(F.col("w") * F.col("ry")).alias("sy"),
            F.sum(F.col("w") * F.col("rx") * F.col("rx")).alias("sxx"), F.sum(F.col("w") * F.col("ry") * F.col("ry")).alias("syy"),
            F.sum(F.col("w") * F.col("rx") * F.col("ry")).alias("sxy"))
        parts.append(spear.select("column_a", "column_b", F.lit("spearman").alias("method"),
                                  _pearson_from_sums(F.col("n"), F.col("sx"), F.col("sy"), F.col("sxx"),
                                                     F.col("syy"), F.col("sxy")).alias("value")))
    txt_pairs = list(combinations(sorted(text), 2))
    if txt_pairs:
        cells = pair_counts(df, txt_pairs)
        pair = ["column_a", "column_b"]
        rows_m = cells.groupBy(*pair, "x").agg(F.sum("n").alias("rx"))
        cols_m = cells.groupBy(*pair, "y").agg(F.sum("n").alias("cy"))
        cj = cells.join(rows_m, [*pair, "x"]).join(cols_m, [*pair, "y"])
        stat = cj.groupBy(*pair).agg(
            F.sum(F.col("n").cast("double") * F.col("n") / (F.col("rx").cast("double") * F.col("cy"))).alias("s"),
            F.sum("n").alias("total"), F.count_distinct("x").alias("r"), F.count_distinct("y").alias("k"))
        k_min = F.least(F.col("r"), F.col("k"))
        chi2 = F.col("total") * (F.col("s") - 1.0)
        parts.append(stat.select(*pair, F.lit("cramers_v").alias("method"),
                                 F.when(k_min > 1, F.sqrt(F.greatest(chi2, F.lit(0.0)) / (F.col("total") * (k_min - 1))))
                                 .alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_a", "column_b", "method", F.col("value").cast("double").alias("value"))


def profile_source(df: DataFrame, name: str, minimal: bool = True) -> dict[str, DataFrame]:
    """Every report of one raw source, before sentinel replacement.

    ``minimal=False`` adds correlations and interactions, the costly pairwise reports.
    """
    num = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType))
           and f.name not in ("line_no",)]
    txt = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    out = {"columns": profile_columns(df)}
    if num:
        out["numeric"] = profile_numeric(df, num)
        out["histogram"] = profile_histogram(df, num)
    if txt:
        out["categorical"] = profile_categorical(df, txt)
    if not minimal:
        if len(num) >= 2:
            out["interactions"] = profile_interactions(df, num)
        if len(num) >= 2 or len(txt) >= 2:
            out["correlations"] = profile_correlations(df, num if len(num) >= 2 else [], txt if len(txt) >= 2 else [])
    return {k: v.select(F.lit(name).alias("source"), "*") for k, v in out.items()}


def missingness_correlations(df: DataFrame, source: str, tokens: Sequence[str] = ("", *CSV_NA_TOKENS)) -> DataFrame:
    """Which columns go missing together: ``(source, column_a, column_b, n_both, correlation)``.

    Missing is NULL, NaN, or text that equals one of ``tokens``. Rows are counted by their set of
    missing columns, kept as bits, in one scan; every pair is then summed from those few sets. Pairs
    are in name order. Columns that are never or always missing are left out, as they can't correlate.
    """
    names = sorted(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}

    def missing(c):
        col = col_of(c)
        if isinstance(types[c], T.StringType):
            return col.isNull() | col.isin(list(tokens))
        return col.isNull() | F.isnan(col) if isinstance(types[c], (T.DoubleType, T.FloatType)) else col.isNull()

    # kept, so that the rows are read once and nothing below is worked out row by row before they are counted
    sets = df.groupBy(*[w.alias(f"w{k}") for k, w in enumerate(bit_words([missing(c) for c in names]))]).count().persist()
    absent = F.filter(F.array(*[F.when(F.col(f"w{i // 62}").bitwiseAND(F.lit(1 << i % 62)) != 0, i) for i in range(len(names))]), lambda i: i.isNotNull())
    pairs = sets.select("count", absent.alias("a")).select("count", "a", F.explode("a").alias("i")).select("count", "i", F.explode("a").alias("j"))
    both = {(r["i"], r["j"]): r["n"] for r in pairs.where("i <= j").groupBy("i", "j").agg(F.sum("count").alias("n")).collect()}  # columns squared at most
    n = sets.agg(F.sum("count")).first()[0] or 0
    sets.unpersist()
    varying = [i for i in range(len(names)) if 0 < both.get((i, i), 0) < n]
    rows = []
    for at, i in enumerate(varying):
        for j in varying[at + 1:]:
            a, b, ab = both[i, i], both[j, j], both.get((i, j), 0)
            rows.append((source, names[i], names[j], ab, (n * ab - a * b) / math.sqrt(a * (n - a)) / math.sqrt(b * (n - b))))
    return df.sparkSession.createDataFrame(rows, "source string, column_a string, column_b string, n_both bigint, correlation double")
