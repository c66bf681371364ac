"""Profiles read their source once and count every row."""

from collections import Counter

from tessera.operators import profile


def test_missing_columns_are_found_once_per_row(spark):
    looked_at = spark.sparkContext.accumulator(0)

    def look(value):
        looked_at.add(1)
        return value

    spark.udf.register("look", look, "string")
    rows = spark.createDataFrame([("1", None, None), ("2", "", "x"), ("3", "y", "x"), ("4", "y", "NA")] * 5, "a string, b string, c string")
    found = profile.missingness_correlations(rows.selectExpr("a", "look(b) as b", "c"), "s").collect()
    assert [(r["column_a"], r["column_b"], r["n_both"]) for r in found] == [("b", "c", 5)]
    assert abs(found[0]["correlation"]) < 1e-12
    assert looked_at.value == 20


def test_pairs_of_values_are_counted_without_copying_rows(spark):
    rows = [("x", None, 1), ("x", "p", 1), ("y", "p", None), (None, None, 2), ("x", "p", 1), ("x", "q", 3)]
    df = spark.createDataFrame(rows, "a string, b string, `c.d` int").repartition(2)
    pairs = [("a", "b"), ("a", "c.d")]
    counts = profile.pair_counts(df, pairs)
    assert "Generate" not in counts._jdf.queryExecution().toString()
    expected = Counter((a, b, row[i], str(row[j])) for row in rows for (a, b), (i, j) in zip(pairs, [(0, 1), (0, 2)])
                       if row[i] is not None and row[j] is not None)
    assert {tuple(r)[:4]: r["n"] for r in counts.collect()} == expected
