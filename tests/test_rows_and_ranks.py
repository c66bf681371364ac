"""First rows per key, label ranks and counted writes against plain Python."""

import random

import pytest
from tessera.operators.clean import deduplicate
from tessera.operators.features import apply_label, label_codes
from tessera.sources.files import write_run_partition

SCHEMA = "k string, line bigint, a string, b string"


def test_rows_that_differ_in_the_place_of_a_null_tie_for_one_winner(spark):
    rows = spark.createDataFrame([("x", 1, "p", None), ("x", 1, None, "p")], SCHEMA)
    assert deduplicate(rows, ["k"], "line").count() == 1


def test_label_codes_rank_values_over_many_partitions(spark):
    values = [f"{chr(97 + i % 26)}{i}" for i in range(5000)] + ["￮", "\U0001F9EC", "", None]
    rows = spark.createDataFrame([(v, str(i % 3)) for i, v in enumerate(values)], "many string, few string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions would be merged
    try:
        codes = label_codes(rows, ["many", "few"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranks = {v: i for i, v in enumerate(sorted({v if v is not None else "nan" for v in values}))}
    assert {(r.column_name, r.value): r.code for r in codes.collect()} == (
        {("many", v): i for v, i in ranks.items()} | {("few", str(i)): i for i in range(3)})
    more = spark.createDataFrame([("a0", "2"), (None, None), ("unseen", "1")], "many string, few string")
    coded = apply_label(more, codes, ["many", "few"]).collect()
    assert sorted(map(tuple, coded), key=str) == sorted([(ranks["a0"], 2), (ranks["nan"], None), (None, 1)], key=str)


def test_writes_count_their_rows(spark, tmp_path):
    assert write_run_partition(spark.range(1000).repartition(5), f"{tmp_path}/t", "one") == 1000
    assert write_run_partition(spark.range(10).where("id > 10"), f"{tmp_path}/t", "two") == 0
