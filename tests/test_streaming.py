from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.validate import SourceRules, raise_on_failures, split_by_rules, validate_sources, ValidationError
from tessera.streaming.landing import ingest_stream
from tessera.streaming.latency import latency_by_minute, latency_stream, read_latency

START = datetime(2025, 12, 1)


def requests(spark, seed, n=300):
    pick = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        received = START + timedelta(seconds=float(pick.integers(0, 600)), microseconds=int(pick.integers(0, 10 ** 6)))
        rows.append((i, ["a", "A", None][i % 3], received - timedelta(seconds=float(pick.exponential(3_000)) - 5), received))
    return spark.createDataFrame(rows, "request_id long, model_name string, sent_at timestamp_ntz, received_at timestamp_ntz")


def test_latency_survives_a_restart(spark, tmp_path):
    source, out, progress = (str(tmp_path / name) for name in ("source", "out", "progress"))
    requests(spark, 1).coalesce(1).write.parquet(source)
    latency_stream(spark, source, out, progress)
    requests(spark, 2).repartition(3).write.mode("append").parquet(source)  # more requests for minutes already reported
    latency_stream(spark, source, out, progress, max_files_per_trigger=1)
    latency_stream(spark, source, out, progress)
    found = sorted(read_latency(spark, out).collect(), key=str)
    rows = spark.read.parquet(source)
    whole = sorted(latency_by_minute(rows).collect(), key=str)
    assert [r[:2] for r in found] == [r[:2] for r in whole] and [r[2:] for r in found] == [pytest.approx(r[2:]) for r in whole]
    assert sum(r.n_requests for r in found) == rows.count() == 600
    delays = [(r.received_at - r.sent_at).total_seconds() for r in rows.where("model_name is null and minute(received_at) = 3").collect()]
    group = next(r for r in found if r.model_name is None and r.window_start.minute == 3)
    assert (group.mean_seconds, group.p95_seconds, group.max_seconds) == pytest.approx((np.mean(delays), np.percentile(delays, 95), max(delays)))


def test_landing_goes_on_where_it_stopped(spark, tmp_path):
    source, raw, manifest, progress = (str(tmp_path / name) for name in ("source", "raw", "manifest", "progress"))
    files = lambda *names: spark.createDataFrame([(f"landing/{n}", START, n.encode()) for n in names], "file_path string, modified_at timestamp_ntz, content binary")
    files("a.csv", "b.txt").write.parquet(source)
    ingest_stream(spark, source, raw, manifest, progress, "first")
    files("c.CSV").write.mode("append").parquet(source)
    ingest_stream(spark, source, raw, manifest, progress, "second")
    assert {(r.run_id, r.file_name) for r in spark.read.parquet(manifest).collect()} == {("first", "a.csv"), ("second", "c.CSV")}


def test_each_row_is_good_or_set_aside(spark, tmp_path):
    rows = [(1, "x", "2"), (2, None, "3"), (3, "Not Available", "1,000"), (4, "y", "11"), (5, "y", "N/A"), (6, "y", "12D"), (6, "y", "12D"), (7, "", None)]
    df = spark.createDataFrame(rows, "line_no int, name string, score string")
    rules = SourceRules(required=("name", "absent"), bounds={"score": (0, 10)})
    good, bad = split_by_rules(df, rules, str(tmp_path / "s"))
    assert good.columns == df.columns and sorted(r.line_no for r in good.collect()) == [1, 5, 7]
    assert sorted(good.unionByName(bad.drop("failed_rules")).collect(), key=str) == sorted(df.collect(), key=str)
    failed = {r.line_no: [tuple(f) for f in r.failed_rules] for r in bad.collect()}
    assert failed == {2: [("name", "required", None)], 3: [("name", "required", "Not Available"), ("score", "bounds", "1,000")],
                      4: [("score", "bounds", "11")], 6: [("score", "bounds", "12D")]}
    good, bad = split_by_rules(df.where("line_no = 1"), rules, str(tmp_path / "s"))  # a rerun leaves nothing of the first run
    assert (good.count(), bad.count()) == (1, 0)
    with pytest.raises(ValidationError, match="score"):
        raise_on_failures(validate_sources({"s": df}, {"s": rules}))


def test_good_rows_are_written_unchanged(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "line_no int, name string")
    split_by_rules(df, SourceRules(required=("name",)), str(tmp_path / "s"))
    good, bad = (spark.read.parquet(str(tmp_path / "s" / folder)) for folder in ("passed=true", "passed=false"))
    assert good.columns == df.columns and sorted(map(tuple, good.collect())) == [(1, "x"), (3, "y")]
    assert bad.columns == [*df.columns, "failed_rules"] and [r.line_no for r in bad.collect()] == [2]
