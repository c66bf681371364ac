"""Validation of raw sources and feature matrices.

Each check is one aggregate per table: every rule of a source is a ``count_if`` in the
same ``agg``, so a source is scanned once however many rules it has. Reports are tidy
DataFrames; raising is a separate call so the report can be written first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import (
    MISSING_TOKENS,
    col_of,
    is_missing_text,
    is_number,
    null_if_tokens,
)


class ValidationError(RuntimeError):
    """Raised after a report lists failing rules."""


@dataclass
class SourceRules:
    """Rules for one source: required columns, inclusive numeric bounds and a row minimum."""

    required: Sequence[str] = ()
    bounds: Mapping[str, tuple[float | None, float | None]] = field(default_factory=dict)
    min_rows: int = 1


def sentinel_to_null(df: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Whole-cell, case-sensitive sentinel strings become NULL in every text column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(null_if_tokens(f.name, sentinels).alias(f.name))
        else:
            cols.append(col_of(f.name))
    return df.select(*cols)


def _missing(c, dtype, tokens) -> "F.Column":
    if isinstance(dtype, T.StringType):
        return is_missing_text(c, tokens)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col_of(c).isNull() | F.isnan(col_of(c))
    return col_of(c).isNull()


def _numeric_failures(c, dtype, lo, hi):
    """(unparsable, below, above) conditions for a non-missing value."""
    col = col_of(c)
    if isinstance(dtype, T.StringType):
        parsable = is_number(col)
        value = F.trim(col).try_cast("double")
    else:
        parsable = F.lit(True)
        value = col.cast("double")
    below = parsable & (value < F.lit(lo)) if lo is not None else F.lit(False)
    above = parsable & (value > F.lit(hi)) if hi is not None else F.lit(False)
    return ~parsable, below, above


def rule_report(df: DataFrame, source: str, rules: SourceRules,
                missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """All rules of one source in one aggregate.

    Rows: ``(source, rule, column_name, n_failed, n_unparsable, n_below, n_above,
    n_rows, min_rows, present)``. When the row minimum fails only the ``min_rows``
    row is kept, as the other checks of such a source are skipped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    entries = []
    for k, c in enumerate(rules.required):
        if c in types:
            aggs.append(F.count_if(_missing(c, types[c], missing_tokens)).alias(f"req{k}"))
    for k, (c, (lo, hi)) in enumerate(rules.bounds.items()):
        if c in types:
            unp, below, above = _numeric_failures(c, types[c], lo, hi)
            present = ~_missing(c, types[c], missing_tokens)
            aggs += [
                F.count_if(present & unp).alias(f"unp{k}"),
                F.count_if(present & below).alias(f"lo{k}"),
                F.count_if(present & above).alias(f"hi{k}"),
            ]
    stats = df.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    null_long = F.lit(None).cast("bigint")
    for k, c in enumerate(rules.required):
        present = c in types
        n_missing = F.col(f"req{k}") if present else null_long
        entries.append(F.struct(
            F.lit("required").alias("rule"), F.lit(c).alias("column_name"),
            (n_missing if present else F.col("n_rows")).alias("n_failed"),
            zero.alias("n_unparsable"), zero.alias("n_below"), zero.alias("n_above"),
            n_missing.alias("n_missing"), F.lit(present).alias("present"),
        ))
    for k, (c, _) in enumerate(rules.bounds.items()):
        if c in types:
            unp, lo, hi = F.col(f"unp{k}"), F.col(f"lo{k}"), F.col(f"hi{k}")
        else:
            unp, lo, hi = zero, zero, zero
        entries.append(F.struct(
            F.lit("bounds").alias("rule"), F.lit(c).alias("column_name"),
            (unp + lo + hi).alias("n_failed"),
            unp.alias("n_unparsable"), lo.alias("n_below"), hi.alias("n_above"),
            null_long.alias("n_missing"), F.lit(c in types).alias("present"),
        ))
    min_ok = F.col("n_rows") >= F.lit(rules.min_rows)
    entries.append(F.struct(
        F.lit("min_rows").alias("rule"), F.lit(None).cast("string").alias("column_name"),
        F.when(min_ok, zero).otherwise(F.col("n_rows")).alias("n_failed"),
        zero.alias("n_unparsable"), zero.alias("n_below"), zero.alias("n_above"),
        null_long.alias("n_missing"), F.lit(True).alias("present"),
    ))
    exploded = stats.select(
        F.lit(source).alias("source"), "n_rows", F.lit(rules.min_rows).cast("bigint").alias("min_rows"),
        F.explode(F.array(*entries)).alias("e"),
    ).select("source", "e.*", "n_rows", "min_rows")
    return exploded.where((F.col("n_rows") >= F.col("min_rows")) | (F.col("rule") == "min_rows"))


def validate_sources(sources: Mapping[str, DataFrame], rules: Mapping[str, SourceRules],
                     missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """The report of every source: ``(source, rule, column_name, n_failed, passed)``."""
    parts = [rule_report(df, name, rules[name], missing_tokens) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "rule", "column_name", "n_failed",
                      (F.col("n_failed") == 0).alias("passed"))


def failed_rules(df: DataFrame, rules: SourceRules, missing_tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The rules that a row breaks, as an array of ``(column_name, rule, value)``; empty for a good row.

    A required column fails when missing, a bounded one when its value is present and is no number or
    lies outside the inclusive range. Columns that the table lacks are a matter for ``rule_report``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    failing = [(c, "required", _missing(c, types[c], missing_tokens)) for c in rules.required if c in types]
    for c, (lo, hi) in rules.bounds.items():
        if c in types:
            unparsable, below, above = _numeric_failures(c, types[c], lo, hi)
            failing.append((c, "bounds", ~_missing(c, types[c], missing_tokens) & (unparsable | below | above)))
    entries = [F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), col_of(c).cast("string").alias("value")))
               for c, rule, bad in failing]
    if not entries:
        return F.array().cast("array<struct<column_name:string,rule:string,value:string>>")
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def split_by_rules(df: DataFrame, rules: SourceRules, path: str, missing_tokens: Sequence[str] = MISSING_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Writes good rows apart from those that break a rule; returns ``(good, set_aside)``.

    Both hold whole rows, repeats included; the rows set aside have one more column, ``failed_rules``. They lie
    in the subfolders ``passed=true`` and ``passed=false`` of ``path``, which are replaced. Each is a write of its
    own, as a write that divides rows between folders sorts them first, on disk when there are many.
    """
    marked = df.withColumn("failed_rules", failed_rules(df, rules, missing_tokens))
    parts = []
    for rows, folder in ((marked.where(F.size("failed_rules") == 0).drop("failed_rules"), "passed=true"),
                         (marked.where(F.size("failed_rules") > 0), "passed=false")):
        rows.write.mode("overwrite").parquet(f"{path}/{folder}")
        parts.append(df.sparkSession.read.schema(rows.schema).parquet(f"{path}/{folder}"))
    return parts[0], parts[1]


def raise_on_failures(report: DataFrame) -> None:
    """Fail once, listing every failing source and rule of a written report."""
    failed = report.where(~F.col("passed")).orderBy("source", "rule", "column_name").collect()
    if failed:
        lines = [f"{r['source']}: {r['rule']}" + (f" on {r['column_name']}" if r["column_name"] else "")
                 + f" ({r['n_failed']} failing)" for r in failed]
        raise ValidationError("validation failed:\n  " + "\n  ".join(lines))


def check_required(df: DataFrame, source: str, required: Sequence[str],
                   missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Per required column: present, n_missing (NULL when absent), passed."""
    rep = rule_report(df, source, SourceRules(required=required, min_rows=0), missing_tokens)
    return rep.where(F.col("rule") == "required").select(
        "source", "column_name", "present", "n_missing",
        (F.col("present") & (F.col("n_missing") == 0)).alias("passed"),
    )


def check_bounds(df: DataFrame, source: str, bounds: Mapping[str, tuple[float | None, float | None]],
                 missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Per bounded column: unparsable, below and above counts of non-missing values."""
    rep = rule_report(df, source, SourceRules(bounds=bounds, min_rows=0), missing_tokens)
    return rep.where(F.col("rule") == "bounds").select(
        "source", "column_name", "n_unparsable", "n_below", "n_above",
        (F.col("n_failed") == 0).alias("passed"),
    )


def check_min_rows(df: DataFrame, source: str, min_rows: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(source).alias("source"), "n_rows", F.lit(min_rows).cast("bigint").alias("min_rows"),
        (F.col("n_rows") >= F.lit(min_rows)).alias("passed"),
    )


def check_feature_matrix(df: DataFrame, target: str, min_rows: int = 100) -> DataFrame:
    """Rules ``min_rows``, ``numeric`` and ``target`` for a training table.

    The row count is the only job; type rules come from the schema. A text target
    passes when every non-null value is a number literal.
    """
    spark = df.sparkSession
    n_rows = df.count()
    non_numeric = sorted(f.name for f in df.schema.fields
                         if not isinstance(f.dataType, T.NumericType))
    types = {f.name: f.dataType for f in df.schema.fields}
    if target not in types:
        target_ok, target_detail = False, target
    elif isinstance(types[target], T.NumericType):
        target_ok, target_detail = True, ""
    elif isinstance(types[target], T.StringType):
        bad = df.where(F.col(target).isNotNull() & ~is_number(target)
                       & (F.col(target) != "NaN")).limit(1).count()
        target_ok, target_detail = bad == 0, "" if bad == 0 else target
    else:
        target_ok, target_detail = False, target
    rows = [
        ("min_rows", n_rows >= min_rows, str(n_rows)),
        ("numeric", not non_numeric, ",".join(non_numeric)),
        ("target", target_ok, target_detail),
    ]
    return _small_frame(spark, rows, "rule string, passed boolean, detail string")


def _small_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)
