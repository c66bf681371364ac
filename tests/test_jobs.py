"""Jobs whose results no single SQL statement states: exact round trips and agreements
between two ways of computing the same thing, over the sf0.01 tables."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from tessera.plans import jobs


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_spine_join_sorts_measures_by_name(spark, folder, con):
    cols = jobs.spine_left_join(spark, folder).columns
    order = [r[0] for r in con.execute(
        "SELECT measure_id FROM outcome_measures WHERE refresh = '2024-10-30' "
        "AND TRY_CAST(trim(score) AS DOUBLE) IS NOT NULL GROUP BY 1 ORDER BY 1").fetchall()]
    assert cols[:2] == ["facility_key", "excess_readmission_ratio"]
    assert cols[2:] == order


def test_landing_manifest_hashes_the_bytes(spark, folder, con):
    manifest = {r["file_name"]: r for r in jobs.ingest_landing_run(spark, folder, "2026-01-01").collect()}
    rows = con.execute("SELECT file_path, content FROM landing_files").fetchall()
    eligible = {}
    for path, content in rows:
        rest = path.split("landing/", 1)[1] if "landing/" in path else None
        if rest is None or "/" in rest or os.path.splitext(rest)[1].lower() not in (".csv", ".parquet"):
            continue
        eligible.setdefault(rest, []).append(bytes(content or b""))
    assert set(manifest) == set(eligible)
    for name, contents in eligible.items():
        row = manifest[name]
        assert row["run_id"] == "2026-01-01"
        assert row["sha256"] in {hashlib.sha256(c).hexdigest() for c in contents}
        assert row["size_bytes"] in {len(c) for c in contents}


def test_streamed_scores_equal_batch_scores(spark, folder):
    keys = ["request_id", "received_at"]
    batch = jobs.batch_score_requests(spark, folder)
    stream = jobs.stream_score_requests(spark, folder)
    assert sorted(stream.columns) == sorted(batch.columns)
    cols = batch.columns
    assert stream.count() == batch.count()
    assert stream.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(stream.select(*cols)).count() == 0
    assert batch.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
