"""Helpers to compare Spark results with DuckDB statements or expected rows."""

import math
import os

import duckdb

TABLES = ["facilities", "readmissions", "survey_answers", "care_measures", "outcome_measures", "infection_measures",
          "gene_expression", "model_predictions", "score_requests", "landing_files", "customer", "orders"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=7):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


def assert_same(spark_df, con, sql: str, digits=7):
    """Rows of a Spark result and of a DuckDB statement agree, in any order, floats to ``digits``."""
    cols = list(spark_df.columns)
    left = _sorted(tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    index = {n.lower(): i for i, n in enumerate(names)}
    missing = [c for c in cols if c.lower() not in index]
    assert not missing, f"statement lacks columns {missing}"
    right = _sorted(tuple(_norm(r[index[c.lower()]], digits) for c in cols) for r in cur.fetchall())
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
