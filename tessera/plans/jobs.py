"""Jobs over the landed tables of one folder: each takes ``(spark, folder)`` and returns a DataFrame.

A job reads Parquet tables ``<folder>/<name>.parquet``, runs one operator or recipe step
on the whole tables and returns its result; jobs that write (raw, interim, reports,
registry, lineage) write under the session's zone root.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import MISSING_TOKENS, RECIPE_SENTINELS, facility_key, null_if_tokens, to_number
from tessera.operators import assemble, boosting, clean, drift, evaluate, explore, features, models, penalised, profile, validate
from tessera.operators import score as scoring
from tessera.plans import recipes as R
from tessera.session import zone_path
from tessera.sources import files, landing, snapshots
from tessera.streaming.landing import ingest_stream
from tessera.streaming.latency import latency_stream, read_latency
from tessera.streaming.scoring import score_stream

log = logging.getLogger(__name__)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return files.read_table(spark, folder, name)


def _each_source(step, sources, workers: int = 6) -> list:
    """``step(source)`` for independent sources at once (results in source order), so their
    jobs share the executors instead of running back to back."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(sources)))) as pool:
        return list(pool.map(step, sources))


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------------ scans, sinks, lineage

def ingest_landing_run(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Land the top-level CSV and Parquet files of the landing table under a run id."""
    return landing.ingest_landing(_t(spark, folder, "landing_files"), zone_path(spark, "raw", "landing"),
                                  zone_path(spark, "lineage", "ingest"), run_id)


def parse_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every landed ``.csv`` file (any folder, any case of extension), fields as text."""
    files_df = _t(spark, folder, "landing_files")
    csv_files = files_df.where(F.lower(F.col("file_path")).endswith(".csv"))
    return landing.parse_csv_content(csv_files)


def write_run_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Write readmissions under each refresh as run id, rewrite the latest run, read back."""
    path = zone_path(spark, "raw", "readmissions_runs")
    rows = _t(spark, folder, "readmissions")
    files.write_run_partition(rows.withColumn("run_id", F.col("refresh")), path)
    files.write_run_partition(rows.where(F.col("refresh") == R.REFRESH_2025).withColumn("run_id", F.col("refresh")), path)
    return files.read_runs(spark, path, rows.schema)


def write_csv_extract(spark: SparkSession, folder: str, run_id: str = "extract") -> DataFrame:
    """Write the pneumonia rows as CSV under a run id and read them back as text."""
    rows = _t(spark, folder, "readmissions").where(F.col("measure_name") == R.PN_MEASURE)
    path = zone_path(spark, "raw", "readmissions_csv", f"run_id={run_id}")
    files.csv_sink(rows, path)
    return files.csv_text_scan(spark, path)


def stage_lineage(spark: SparkSession, folder: str, run_id: str = "lineage") -> DataFrame:
    """Row and column counts per hospital source and refresh, appended to the lineage table."""
    tables = {name: _t(spark, folder, name) for name in R.HOSPITAL_SOURCES}
    rows = snapshots.lineage_rows(tables, "refresh").persist()
    snapshots.record_lineage(rows, zone_path(spark, "lineage", "stages"), run_id, "read")
    return rows.select("source", "refresh", "n_rows", F.col("n_columns").cast("int").alias("n_columns"))


def previous_refresh_rows(spark: SparkSession, folder: str, current: str = R.REFRESH_2025) -> DataFrame:
    """Every readmission row of the refresh just before ``current``."""
    return files.previous_snapshot(_t(spark, folder, "readmissions"), current, "refresh")


def benchmark_snapshot_refresh(spark: SparkSession, folder: str, version: str | None = None,
                               enabled: bool = True) -> DataFrame:
    """Freeze the gene table as a benchmark version and make it current."""
    gene = _t(spark, folder, "gene_expression")
    version = version or landing.default_run_id()
    out = snapshots.create_benchmark(gene, zone_path(spark, "benchmark", "gene"), version, enabled)
    if out is None:
        return _frame(spark, [], "version string, n_rows bigint, n_columns int, checksum string, current boolean")
    return out


# ------------------------------------------------------------------ validation

def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return validate.sentinel_to_null(_t(spark, folder, "survey_answers"), RECIPE_SENTINELS)


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    a = validate.check_required(_t(spark, folder, "readmissions"), "readmissions", ["facility_id", "measure_name"])
    b = validate.check_required(_t(spark, folder, "survey_answers"), "survey_answers", ["facility_id", "hcahps_question"])
    return a.unionByName(b)


def check_bounds(spark: SparkSession, folder: str) -> DataFrame:
    a = validate.check_bounds(_t(spark, folder, "readmissions"), "readmissions", {R.TARGET: (0.0, 5.0)})
    b = validate.check_bounds(_t(spark, folder, "survey_answers"), "survey_answers",
                              {"hcahps_linear_mean_value": (0.0, 100.0), "survey_response_rate_percent": (0.0, None)})
    return a.unionByName(b)


def check_min_rows(spark: SparkSession, folder: str) -> DataFrame:
    mins = {"readmissions": 100, "survey_answers": 1000, "care_measures": 1000, "outcome_measures": 1000,
            "infection_measures": 1000, "facilities": 1000}
    parts = [validate.check_min_rows(_t(spark, folder, s), s, m) for s, m in mins.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_raw_sources(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Every rule of every hospital source; the report is written, then failures raise when asked."""
    report = validate.validate_sources({s: _t(spark, folder, s) for s in R.HOSPITAL_SOURCES}, R.HOSPITAL_RULES).persist()
    report.write.mode("overwrite").parquet(zone_path(spark, "reports", "validation"))
    if fail:
        validate.raise_on_failures(report)
    return report


def quarantine_bad_rows(spark: SparkSession, folder: str, run_id: str = "quarantine") -> DataFrame:
    """Every source written as good rows and rows that break a rule; one row per failing line and column."""
    def one(s):
        rules = R.HOSPITAL_RULES[s]
        _, set_aside = validate.split_by_rules(_t(spark, folder, s), rules, zone_path(spark, "interim", "validated", s, f"run_id={run_id}"))
        failures = set_aside.select("line_no", F.explode("failed_rules").alias("f")).select("line_no", "f.*")
        return failures.groupBy("line_no", "column_name").agg(
            F.min("rule").alias("rule"), F.min("value").alias("value"), F.count("*").alias("n_rows")).select(F.lit(s).alias("source"), "*")

    return reduce(DataFrame.unionByName, _each_source(one, list(R.HOSPITAL_RULES)))


def check_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_feature_matrix(_t(spark, folder, "gene_expression"), R.GENE_TARGET, 100)


# ------------------------------------------------------------------ profiling

GENE_NUMERIC = list(R.GENE_PREDICTORS) + [R.GENE_TARGET]


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_columns(_t(spark, folder, "facilities"))


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_profile_columns(_t(spark, folder, "survey_answers"))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_numeric(_t(spark, folder, "gene_expression"), GENE_NUMERIC)


def profile_categorical(spark: SparkSession, folder: str) -> DataFrame:
    fac = _t(spark, folder, "facilities")
    txt = [f.name for f in fac.schema.fields if isinstance(f.dataType, T.StringType)]
    return profile.profile_categorical(fac, txt, 10)


def profile_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_histogram(_t(spark, folder, "gene_expression"), GENE_NUMERIC, 10)


def profile_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_interactions(_t(spark, folder, "gene_expression"), GENE_NUMERIC, 10)


def profile_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_correlations(_t(spark, folder, "gene_expression"), GENE_NUMERIC,
                                        ["tissue", "chromosome", "batch"])


def missingness_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of each raw source go missing together."""
    return reduce(DataFrame.unionByName, _each_source(
        lambda s: profile.missingness_correlations(_t(spark, folder, s), s), list(R.HOSPITAL_SOURCES)))


def profile_raw_sources(spark: SparkSession, folder: str, sources: Sequence[str] = R.HOSPITAL_SOURCES) -> DataFrame:
    """Column profiles of the raw sources; all other reports are written to the reports zone.

    Text columns that mostly hold numbers get numeric summaries and histograms. Text pairs enter the
    correlation report only when both columns have few categories.
    """
    def one(s):
        df = _t(spark, folder, s)
        cols = profile.profile_columns(df).persist()
        low = [r["column_name"] for r in cols.where((F.col("data_type") == "STRING") & (F.col("n_distinct") >= 2)
                                                    & (F.col("n_distinct") <= 60)).collect()]
        txt = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        base = zone_path(spark, "reports", "profile", s)
        profile.profile_categorical(df, txt).write.mode("overwrite").parquet(base + "/categorical")
        measures = [row["column_name"] for row in clean.coerce_decisions(df).where("converted").collect()]
        if measures:
            numbers = df.select(*[to_number(c).alias(c) for c in measures]).persist()  # read by many passes
            profile.profile_numeric(numbers, measures).write.mode("overwrite").parquet(base + "/numeric")
            profile.profile_histogram(numbers, measures).write.mode("overwrite").parquet(base + "/histogram")
            numbers.unpersist()
        if len(low) >= 2:
            profile.profile_correlations(df, [], low).write.mode("overwrite").parquet(base + "/correlations")
        return cols.select(F.lit(s).alias("source"), "*")

    return reduce(DataFrame.unionByName, _each_source(one, list(sources)))


# ------------------------------------------------------------------ cleaning

def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    care = validate.sentinel_to_null(_t(spark, folder, "care_measures"), MISSING_TOKENS)
    return clean.coerce_decisions(care, protect=["facility_id"])


def drop_high_missing(spark: SparkSession, folder: str) -> DataFrame:
    fac = validate.sentinel_to_null(_t(spark, folder, "facilities"), MISSING_TOKENS)
    return clean.missing_share_decisions(fac, 0.5)


def drop_pattern_columns(spark: SparkSession, folder: str) -> DataFrame:
    cols = _t(spark, folder, "survey_answers").columns
    patterns = ["Footnote", "Start_Date", "End_Date", "Facility_Name", "Address", "City_Town", "ZIP_Code",
                "County_Parish", "Telephone_Number"]
    return _frame(spark, clean.pattern_decisions(cols, patterns), "column_name string, dropped boolean, pattern string")


def impute_median_mode(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for name in ("gene_expression", "facilities"):
        fills = clean.fill_values(_t(spark, folder, name))
        parts.append(fills.select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    return clean.approx_fill_values(_t(spark, folder, "gene_expression"), GENE_NUMERIC)


def impute_iterative(spark: SparkSession, folder: str) -> DataFrame:
    """The gene table with numeric gaps filled by chained regression."""
    gene = _t(spark, folder, "gene_expression")
    out, _ = clean.impute_iterative(gene, GENE_NUMERIC)
    return out


def deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    return clean.deduplicate(_t(spark, folder, "survey_answers"), ["facility_id", "hcahps_measure_id", "refresh"], "line_no")


def clean_gene_expression(spark: SparkSession, folder: str, run_id: str = "gene") -> DataFrame:
    """Median/mode filled, de-duplicated gene table, written to the interim zone."""
    gene = _t(spark, folder, "gene_expression")
    rules = clean.CleaningRules(sentinels=(), protect=(), drop_patterns=(), coerce=False)
    out, _ = clean.clean_table(gene, rules)
    path = zone_path(spark, "interim", "gene_expression")
    files.write_run_partition(out, path, run_id)
    return files.read_runs(spark, path, out.schema).where(F.col("run_id") == run_id).select(*gene.columns)


def _hospital_clean_rules():
    return clean.CleaningRules(sentinels=MISSING_TOKENS, protect=("facility_id", "score", "hcahps_linear_mean_value"),
                               drop_patterns=R.LAGGED_DROP_PATTERNS)


def clean_sources(spark: SparkSession, folder: str, run_id: str = "clean") -> DataFrame:
    """Clean the six hospital sources into the interim zone; one report row per source."""
    def one(s):
        df = _t(spark, folder, s)
        out, rep = clean.clean_table(df, _hospital_clean_rules())
        path = zone_path(spark, "interim", s)
        rows_out = files.write_run_partition(out, path, run_id)
        return s, rep["rows_in"], rows_out, rep["columns_in"], rep["columns_out"], rep["dropped_columns"]

    rows = _each_source(one, list(R.HOSPITAL_SOURCES))
    report = _frame(spark, rows, "source string, rows_in bigint, rows_out bigint, columns_in int, columns_out int, "
                                 "dropped_columns array<string>")
    snapshots.record_lineage(report, zone_path(spark, "lineage", "clean"), run_id, "clean")
    return report


def clean_survey_answers(spark: SparkSession, folder: str, run_id: str = "clean") -> DataFrame:
    """The survey source cleaned with the lagged recipe's rules, written to the interim zone."""
    df = _t(spark, folder, "survey_answers")
    rules = clean.CleaningRules(sentinels=MISSING_TOKENS, protect=("facility_id", "hcahps_linear_mean_value"),
                                drop_patterns=R.LAGGED_DROP_PATTERNS)
    out, rep = clean.clean_table(df, rules)
    path = zone_path(spark, "interim", "survey_answers_lagged")
    n_out = files.write_run_partition(out, path, run_id)
    back = files.read_runs(spark, path, out.schema).where(F.col("run_id") == run_id).drop("run_id")
    snapshots.record_lineage(_frame(spark, [("survey_answers", rep["rows_in"], n_out, rep["columns_in"], rep["columns_out"],
                                             rep["dropped_columns"])],
                                    "source string, rows_in bigint, rows_out bigint, columns_in int, columns_out int, "
                                    "dropped_columns array<string>"),
                             zone_path(spark, "lineage", "clean"), run_id, "clean")
    return back


# ------------------------------------------------------------------ assembly

def normalize_facility_key(spark: SparkSession, folder: str) -> DataFrame:
    ids = _t(spark, folder, "outcome_measures").select("facility_id").distinct()
    return ids.select("facility_id", facility_key("facility_id").alias("facility_key"))


def spine_select(spark: SparkSession, folder: str) -> DataFrame:
    rows = assemble.with_key(_t(spark, folder, "readmissions"), "facility_id")
    spine = assemble.spine_select(rows, R.KEY, "line_no", "measure_name", R.PN_MEASURE, partition_by=["refresh"])
    return spine.select("refresh", R.KEY, "facility_id", "line_no", R.TARGET)


def pivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    rows = assemble.with_key(_t(spark, folder, "infection_measures").where(F.col("refresh") == R.REFRESH_2024), "facility_id")
    wide, _ = assemble.pivot_measures(rows, R.KEY, "measure_id", "score", "line_no", "_SIR")
    return wide


def _pn_spine(spark, folder, refresh, columns=None):
    rows = assemble.with_key(_t(spark, folder, "readmissions").where(F.col("refresh") == refresh), "facility_id")
    return assemble.spine_select(rows, R.KEY, "line_no", "measure_name", R.PN_MEASURE, columns=columns)


def spine_left_join(spark: SparkSession, folder: str) -> DataFrame:
    spine = _pn_spine(spark, folder, R.REFRESH_2024, [R.TARGET]).select(R.KEY, to_number(R.TARGET).alias(R.TARGET))
    side_rows = assemble.with_key(_t(spark, folder, "outcome_measures").where(F.col("refresh") == R.REFRESH_2024),
                                  "facility_id")
    wide, _ = assemble.pivot_measures(side_rows, R.KEY, "measure_id", "score", "line_no")
    return assemble.spine_left_join(spine, [wide], R.KEY)


def direct_join(spark: SparkSession, folder: str) -> DataFrame:
    spine = _pn_spine(spark, folder, R.REFRESH_2024, ["state"]).select(R.KEY, "state")
    fac = assemble.with_key(_t(spark, folder, "facilities").where(F.col("refresh") == R.REFRESH_2024), "facility_id")
    side = fac.select(R.KEY, "line_no", "state", "hospital_type", "hospital_ownership", "emergency_services", "overall_rating")
    return assemble.direct_join(spine, side, R.KEY, "line_no").select(
        R.KEY, "state", "hospital_type", "hospital_ownership", "emergency_services", "overall_rating")


def concat_sources(spark: SparkSession, folder: str) -> DataFrame:
    return assemble.concat_sources([_t(spark, folder, "care_measures"), _t(spark, folder, "outcome_measures")])


def lagged_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each fiscal year's pneumonia target with prior-year mortality and infection predictors."""
    rows = assemble.with_key(_t(spark, folder, "readmissions"), "facility_id")
    spine = assemble.spine_select(rows, R.KEY, "line_no", "measure_name", R.PN_MEASURE, partition_by=["fiscal_year"])
    spine = spine.select("fiscal_year", R.KEY, to_number(R.TARGET).alias(R.TARGET))
    year = F.when(F.col("refresh") == R.REFRESH_2024, 2024).when(F.col("refresh") == R.REFRESH_2025, 2025)

    def measure(table, measure_id, name):
        t = assemble.with_key(_t(spark, folder, table), "facility_id").where(F.col("measure_id") == measure_id)
        t = t.select(R.KEY, year.alias("fiscal_year"), to_number("score").alias("v"), "line_no").where(F.col("v").isNotNull())
        return t.groupBy(R.KEY, "fiscal_year").agg(F.min_by("v", "line_no").alias(name))

    mort = measure("outcome_measures", "MORT_30_PN", "prior_mort_30_pn")
    hai = measure("infection_measures", "HAI_1_SIR", "prior_hai_1_sir")
    preds = mort.join(hai, [R.KEY, "fiscal_year"], "full")
    out = assemble.lagged_join(spine, preds, R.KEY, "fiscal_year", 1)
    return out.select("fiscal_year", R.KEY, R.TARGET, "prior_mort_30_pn", "prior_hai_1_sir")


# ------------------------------------------------------------------ features

def frequency_encode(spark: SparkSession, folder: str) -> DataFrame:
    return features.frequency_codes(_t(spark, folder, "facilities"), ["state", "hospital_type", "hospital_ownership"])


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    return features.label_codes(_t(spark, folder, "facilities"), ["emergency_services", "ehr_interoperability",
                                                                   "birthing_friendly"])


def drop_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Readmissions without the key, filter and target-derived columns, and without rows lacking a target."""
    return features.drop_leakage(_t(spark, folder, "readmissions"), list(R.LEAKAGE_COLUMNS), R.TARGET)


def nzv_filter(spark: SparkSession, folder: str) -> DataFrame:
    return features.nzv_decisions(_t(spark, folder, "facilities"), 0.95)


def fill_non_finite(spark: SparkSession, folder: str) -> DataFrame:
    return features.fill_non_finite_decisions(_t(spark, folder, "gene_expression"))


def boxcox_target(spark: SparkSession, folder: str) -> DataFrame:
    gene = _t(spark, folder, "gene_expression").dropDuplicates(["measurement_id"])
    fit = features.boxcox_fit(gene, R.GENE_TARGET)
    return _frame(spark, [(fit.n, fit.shift, fit.lam, fit.log_likelihood)],
                  "n bigint, shift double, lambda double, log_likelihood double")


def _gene(spark, folder):
    return R.gene_matrix(_t(spark, folder, "gene_expression"))


def vif_scores(spark: SparkSession, folder: str) -> DataFrame:
    g, _ = features.gram_matrix(_gene(spark, folder), R.GENE_PREDICTORS)
    vifs = features.vif_from_gram(g)
    return _frame(spark, list(zip(R.GENE_PREDICTORS, vifs)), "column_name string, vif double")


def vif_prune(spark: SparkSession, folder: str, threshold: float = 5.0) -> DataFrame:
    g, _ = features.gram_matrix(_gene(spark, folder), R.GENE_PREDICTORS)
    rows = features.vif_prune_order(g, R.GENE_PREDICTORS, threshold)
    return _frame(spark, rows, "column_name string, drop_step int, vif_at_drop double")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    gene = _t(spark, folder, "gene_expression")
    cols = list(R.GENE_PREDICTORS)
    return features.apply_scale(gene.select("measurement_id", *cols), features.scale_stats(gene, cols))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    ids = _t(spark, folder, "gene_expression").select("measurement_id").distinct()
    return features.train_test_split(ids, "measurement_id", 0.8, 42)


def build_clinical_features(spark: SparkSession, folder: str) -> DataFrame:
    """The clinical train and test feature matrix (scaled predictors, Box-Cox target, split)."""
    return _clinical_features(spark, folder).matrix


def _clinical_features(spark, folder) -> R.FeatureResult:
    rules = R.hospital_cleaning(R.CLINICAL_DROP_PATTERNS, ("facility_id", "hcahps_linear_mean_value", R.TARGET))
    readm = R.clean_source(_t(spark, folder, "readmissions").where(F.col("refresh") == R.REFRESH_2024), rules)
    survey = _t(spark, folder, "survey_answers").where(F.col("refresh") == R.REFRESH_2024)
    survey = R.clean_source(survey, rules)
    assembled = R.assemble_hospital(readm, [(R.SURVEY_PIVOT, survey)]).persist()
    return R.build_features(assembled, R.CLINICAL_FEATURES)


# ------------------------------------------------------------------ models

def _fit_linear(spark, folder, spec: models.ModelSpec) -> DataFrame:
    m = _gene(spark, folder)
    model = models.fit_model(spec, m, list(R.GENE_PREDICTORS), R.GENE_TARGET)
    return _frame(spark, models.coefficient_table(model, R.GENE_PREDICTORS), "term string, coefficient double")


def fit_ols(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_linear(spark, folder, models.ModelSpec("ols", "ols"))


def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_linear(spark, folder, models.ModelSpec("ridge", "ridge", {"alpha": 1.0}))


def fit_lasso(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_linear(spark, folder, models.ModelSpec("lasso", "lasso", {"alpha": 0.001, "max_iter": 2000}))


def fit_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_linear(spark, folder, models.ModelSpec("elastic_net", "elastic_net",
                                                       {"alpha": 0.01, "l1_ratio": 0.5, "max_iter": 2000}))


def tune_lasso_penalty(spark: SparkSession, folder: str, alphas: Sequence[float] = (0.001, 0.1, 1.0), folds: int = 5) -> DataFrame:
    """Cross-validated error of the gene table's lasso model per penalty, and the best penalty."""
    fold = F.pmod("measurement_id", F.lit(folds))
    return penalised.tune_penalty(_gene(spark, folder), R.GENE_PREDICTORS, R.GENE_TARGET, fold, alphas)


def _fit_tree(spark, folder, spec) -> DataFrame:
    m = features.train_test_split(_gene(spark, folder), "measurement_id", 0.8, 42)
    _, preds = models.train_models([spec], m, list(R.GENE_PREDICTORS), R.GENE_TARGET, "measurement_id")
    return preds


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test predictions of a 100-tree forest with square-root feature subsets."""
    return _fit_tree(spark, folder, models.ModelSpec("random_forest", "random_forest",
                                                     {"n_estimators": 100, "max_features": "sqrt", "random_state": 42}))


def fit_gbm(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test predictions of 100 boosted depth-6 trees at learning rate 0.05."""
    return _fit_tree(spark, folder, R.GENE_MODELS[1])


def fit_leafwise_gbm(spark: SparkSession, folder: str, trees: int = 30, learning_rate: float = 0.15) -> DataFrame:
    """Train and test predictions of boosted trees that grow leaf by leaf, with up to 31 leaves each."""
    m = features.train_test_split(_gene(spark, folder), "measurement_id", 0.8, 42).persist()
    cols = list(R.GENE_PREDICTORS)
    model = boosting.fit_leafwise(m.where(F.col("split") == "train"), cols, R.GENE_TARGET, trees, learning_rate, max_depth=6)
    scored = model.predict(m.select("measurement_id", "split", *cols, F.col(R.GENE_TARGET).alias("y_true")), "y_pred")
    return scored.select("split", F.col("measurement_id").alias("row_key"), "y_true", "y_pred")


def feature_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    m = _gene(spark, folder).persist()
    cols = list(R.GENE_PREDICTORS)
    st = m.agg(*[F.var_samp(c).alias(f"v{i}") for i, c in enumerate(cols)],
               *[F.corr(c, R.GENE_TARGET).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    forest = models.fit_model(models.ModelSpec("rf", "random_forest", {"n_estimators": 50, "max_features": "sqrt"}),
                              m, cols, R.GENE_TARGET)
    imp = models.feature_importances(forest, cols)
    corr = [(c, st[f"c{i}"]) for i, c in enumerate(cols)]
    order = sorted(corr, key=lambda t: (-(abs(t[1]) if t[1] is not None else -1), t[0]))
    rank = {c: i + 1 for i, (c, _) in enumerate(order)}
    rows = [(c, st[f"v{i}"], st[f"c{i}"], rank[c], imp[c]) for i, c in enumerate(cols)]
    return _frame(spark, rows, "column_name string, variance double, target_corr double, corr_rank int, importance double")


# ------------------------------------------------------------------ evaluation

def _preds(spark, folder):
    return _t(spark, folder, "model_predictions")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.regression_metrics(_preds(spark, folder))


def error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.error_metrics(_preds(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    wide = evaluate.wide_metrics(_preds(spark, folder))
    gated = evaluate.quality_gate(wide, evaluate.thresholds_frame(spark, evaluate.RECIPE_THRESHOLDS))
    return gated.select(*evaluate.MODEL_KEYS, "test_r2", "test_rmse", "status", "reason")


def run_champion(spark: SparkSession, folder: str) -> DataFrame:
    wide = evaluate.wide_metrics(_preds(spark, folder))
    gated = evaluate.quality_gate(wide, evaluate.thresholds_frame(spark, evaluate.RECIPE_THRESHOLDS))
    return evaluate.run_champion(gated)


def bootstrap_rmse_ci(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.bootstrap_rmse_ci(_preds(spark, folder))


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's test error against its previous run and its best run so far."""
    return evaluate.compare_runs(_preds(spark, folder))


def baseline_lift(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.baseline_lift(_preds(spark, folder))


def evaluate_register_models(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Gate, champion and one evaluation row per model, appended to the evaluation table.

    With ``fail``, a run in which a model errored or none registered raises after the rows are written.
    """
    rows = evaluate.evaluation_rows(_preds(spark, folder),
                                    evaluate.thresholds_frame(spark, evaluate.RECIPE_THRESHOLDS)).persist()
    rows.write.mode("append").parquet(zone_path(spark, "reports", "evaluation"))
    if fail:
        evaluate.raise_on_failed_runs(rows)
    return rows.select(*evaluate.MODEL_KEYS, "status", "test_rmse", "test_r2", "train_rmse", "train_r2", "champion")


def champion_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-run candidate against the previous run's model of the same name, on the frozen gene benchmark.

    The gene matrix is frozen as a benchmark; the production model is fit on the rows of the
    earlier batches, the candidate on all training rows; both are scored on the benchmark's
    test rows and their bootstrap RMSE intervals compared, for every gene model that the
    predictions table names.
    """
    preds = _preds(spark, folder)
    names = [r["model_name"] for r in preds.where(F.col("recipe") == "gene").select("model_name").distinct().collect()]
    specs = [s for s in R.GENE_MODELS if s.name in names] or list(R.GENE_MODELS)
    m = features.train_test_split(_gene(spark, folder), "measurement_id", 0.8, 42).persist()
    bench_dir = zone_path(spark, "benchmark", "gene_matrix")
    snapshots.create_benchmark(m, bench_dir, "challenger")
    bench = snapshots.load_current_benchmark(spark, bench_dir)
    test = bench.where(F.col("split") == "test")
    cols = list(R.GENE_PREDICTORS)
    out = None
    for spec in specs:
        train = m.where(F.col("split") == "train")
        batches = sorted(r[0] for r in train.select("batch").distinct().collect() if r[0] is not None)
        prod = models.fit_model(spec, train.where(F.col("batch").isin(batches[:-1] or batches)), cols, R.GENE_TARGET)
        cand = models.fit_model(spec, train, cols, R.GENE_TARGET)

        def pred(model, spec=spec):
            return models.predictions(model, test, ["measurement_id", "split"], R.GENE_TARGET).select(
                F.lit("gene").alias("recipe"), F.lit(spec.name).alias("model_name"), "split",
                F.col("measurement_id").alias("row_key"), "y_true", "y_pred")

        cmp = evaluate.champion_challenger(pred(cand), pred(prod), ["recipe", "model_name"])
        out = cmp if out is None else out.unionByName(cmp)
    return out


# ------------------------------------------------------------------ exploration

def _scaled_gene(spark, folder):
    """The gene matrix with scaled predictors; the target takes no part in exploration."""
    cols = list(R.GENE_PREDICTORS)
    m = _gene(spark, folder)
    return explore.scaled_matrix(m, cols), cols


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    m, cols = _scaled_gene(spark, folder)
    return explore.pca_variance(m, cols)


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    m, cols = _scaled_gene(spark, folder)
    out, _ = explore.kmeans_sweep(m, cols, 10, 10, 42, key="measurement_id")
    return out


def kmeans_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every gene measurement with its cluster, for the number of clusters that the sweep finds best."""
    m, cols = _scaled_gene(spark, folder)
    m = m.persist()
    _, info = explore.kmeans_sweep(m, cols, 10, 10, 42, key="measurement_id")
    if info["best_k"] is None:
        return _frame(spark, [], "measurement_id bigint, k int, cluster int, distance double")
    found = explore.assign_clusters(m.select("measurement_id", *cols), cols, info["centers"][info["best_k"]], distance="distance")
    return found.select("measurement_id", F.lit(info["best_k"]).alias("k"), F.col("_c").cast("int").alias("cluster"), "distance")


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    m, cols = _scaled_gene(spark, folder)
    sil = explore.silhouette_by_label(m.select(F.col("measurement_id").alias("_pid"), *cols, "tissue"), cols, "tissue")
    return sil.select(F.col("label").alias("tissue"), "n", "mean_s")


def silhouette_sampled(spark: SparkSession, folder: str, size: int = explore.SAMPLE_POINTS) -> DataFrame:
    gene = _t(spark, folder, "gene_expression").dropDuplicates(["measurement_id"])
    cols = list(R.GENE_PREDICTORS)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    pts = explore.scaled_matrix(gene.where(cond), cols).select("measurement_id", *cols, "tissue") \
        .withColumnRenamed("measurement_id", "_pid").where(F.col("tissue").isNotNull()).persist()
    sample = explore.seeded_sample(pts, "_pid", "tissue", size, 42)
    n_sample = sample.count()
    sil = explore.silhouette_by_label(pts, cols, "tissue", sample)
    return sil.select(F.col("label").alias("tissue"), "n", F.lit(n_sample).cast("bigint").alias("sample_size"), "mean_s")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    rows = _pn_spine(spark, folder, R.REFRESH_2024, [R.TARGET]).select(R.KEY, to_number(R.TARGET).alias(R.TARGET))
    fac = assemble.with_key(_t(spark, folder, "facilities").where(F.col("refresh") == R.REFRESH_2024), "facility_id")
    first = assemble.first_per_key(fac.where(F.col(R.KEY).isNotNull()).select(R.KEY, "line_no", "hospital_type"),
                                   [R.KEY], "line_no")
    j = rows.join(first.drop("line_no"), R.KEY, "left")
    return explore.cluster_profile(j, "hospital_type", R.TARGET)


def hospital_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of facilities by scaled lagged predictors, profiled by mean readmission ratio."""
    fr = _lagged_features(spark, folder)
    m = fr.matrix.persist()
    out, info = explore.kmeans_sweep(m, fr.predictors, 10, 10, 42, key=fr.key)
    labelled = explore.assign_clusters(m.select(*fr.predictors, fr.target), fr.predictors,
                                       info["centers"][info["best_k"]])
    prof = explore.cluster_profile(labelled, "_c", fr.target)
    pca = explore.pca_variance(m, fr.predictors).first()
    return prof.select(F.lit(info["best_k"]).alias("k"), "*", F.lit(pca["ratio"]).alias("pc1_ratio"),
                       F.lit(pca["n_for_80"]).alias("n_for_80"))


# ------------------------------------------------------------------ drift

def _pn_refresh(spark, folder, refresh):
    r = _t(spark, folder, "readmissions")
    return r.where((F.col("refresh") == refresh) & (F.col("measure_name") == R.PN_MEASURE))


def _drift_inputs(df):
    return df.select(to_number(R.TARGET).alias(R.TARGET), to_number("number_of_discharges").alias("number_of_discharges"),
                     "state")


def drift_tests(spark: SparkSession, folder: str) -> DataFrame:
    ref = _drift_inputs(_pn_refresh(spark, folder, R.REFRESH_2024))
    cur = _drift_inputs(_pn_refresh(spark, folder, R.REFRESH_2025))
    res = drift.column_drift(ref, cur, [R.TARGET, "number_of_discharges"], ["state"], method="tests")
    return drift.drift_frame(spark, res)


def drift_distances(spark: SparkSession, folder: str) -> DataFrame:
    ref = _drift_inputs(_pn_refresh(spark, folder, R.REFRESH_2024))
    cur = _drift_inputs(_pn_refresh(spark, folder, R.REFRESH_2025))
    res = drift.column_drift(ref, cur, [R.TARGET, "number_of_discharges"], ["state"], method="distances")
    return drift.drift_frame(spark, res)


def dataset_drift(spark: SparkSession, folder: str) -> DataFrame:
    gene = _t(spark, folder, "gene_expression")
    num = list(GENE_NUMERIC)
    res = drift.column_drift(gene.where(F.col("batch") == "B1"), gene.where(F.col("batch") == "B4"), num,
                             ["tissue", "chromosome"])
    d = drift.dataset_drift(res)
    return _frame(spark, [(d["n_columns"], d["n_drifted"], d["share"], d["dataset_drift"])],
                  "n_columns int, n_drifted int, share double, dataset_drift boolean")


def drift_report_run(spark: SparkSession, folder: str, current: str = R.REFRESH_2025) -> DataFrame:
    """This refresh against the previous one, appended to the drift table with both shapes."""
    readm = _t(spark, folder, "readmissions")
    num = ["number_of_discharges", R.TARGET, "predicted_readmission_rate", "expected_readmission_rate"]

    def view(df):
        return df.select(*[to_number(c).alias(c) for c in num], "measure_name")

    cur = readm.where(F.col("refresh") == current)
    prev = files.previous_snapshot(readm, current, "refresh")
    baseline = prev.limit(1).count() == 0
    ref = cur if baseline else prev
    if baseline:
        log.warning("no refresh before %s: it is compared with itself", current)
    res = drift.column_drift(view(ref), view(cur), num, ["measure_name"])
    d = drift.dataset_drift(res)
    # classical tests report their p-value, distances their value
    rows = [(r["column_name"], r["method"], r["statistic"] if r["p_value"] is None else r["p_value"], r["drifted"], d["dataset_drift"], baseline) for r in res]
    out = _frame(spark, rows, "column_name string, method string, statistic double, drifted boolean, "
                              "dataset_drift boolean, baseline boolean")
    shapes = (ref.count(), len(ref.columns), cur.count(), len(cur.columns))
    out.select("*", F.lit(current).alias("run_id"), F.lit(shapes[0]).alias("reference_rows"),
               F.lit(shapes[1]).alias("reference_columns"), F.lit(shapes[2]).alias("current_rows"),
               F.lit(shapes[3]).alias("current_columns")).write.mode("append").parquet(zone_path(spark, "reports", "drift"))
    return out


# ------------------------------------------------------------------ scoring

def inverse_boxcox(spark: SparkSession, folder: str, lam: float = -0.3, shift: float = 0.5) -> DataFrame:
    p = _preds(spark, folder)
    return p.select("recipe", "run_id", "model_name", "row_key", "y_pred",
                    features.inverse_boxcox(F.col("y_pred"), lam, shift).alias("original"))


SERVING_RECIPE = "serving"


def ensure_serving_models(spark: SparkSession, folder: str, registry: str | None = None) -> list[scoring.RegisteredModel]:
    """Models of the serving recipe, trained from the clinical tables when the registry has none.

    Features are the request fields (survey topics and state frequency); the pipeline holds
    the population scaler and the regressor, so requests send raw values. The champion by
    test RMSE becomes Production, the others Staging.
    """
    from pyspark.ml.feature import SQLTransformer

    registry = registry or zone_path(spark, "registry")
    have = scoring.latest_versions(spark, registry, SERVING_RECIPE)
    if have:
        return have
    matrix = R.serving_matrix(_t(spark, folder, "readmissions"), _t(spark, folder, "survey_answers"))
    fields = list(R.SERVING_FIELDS)
    med = clean.fill_values(matrix, columns=fields).collect()
    matrix = clean.apply_fill(matrix, med)
    bc = features.boxcox_fit(matrix, R.TARGET)
    matrix = matrix.withColumn(R.TARGET, features.boxcox_apply(F.col(R.TARGET), bc))
    stats = features.scale_stats(matrix, fields)
    scale_sql = ", ".join(
        f"({f} - {stats[f][0]!r}) / {stats[f][1]!r} AS _z_{f}" if stats[f][1] else f"0.0 AS _z_{f}" for f in fields)
    scaler = SQLTransformer(statement=f"SELECT *, {scale_sql} FROM __THIS__")
    split = features.train_test_split(matrix, R.KEY, 0.8, 42).persist()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    zcols = [f"_z_{f}" for f in fields]
    n, sigma = models.label_stats(train, R.TARGET)

    def fit(spec):
        est = models.make_estimator(spec, n, sigma, len(zcols), R.TARGET)
        pipe = models.fit_stages([scaler, models.assembler(zcols), est], train, n)
        err = pipe.transform(test).agg(F.sqrt(F.avg((F.col("prediction") - F.col(R.TARGET)) ** 2))).first()[0]
        return err if err is not None else float("inf"), spec.name, pipe

    with ThreadPoolExecutor(max_workers=len(R.LAGGED_MODELS)) as pool:
        fitted = list(pool.map(fit, R.LAGGED_MODELS))
    best = min(fitted, key=lambda t: t[0])[1]
    for _, name, pipe in fitted:
        scoring.register_model(spark, registry, SERVING_RECIPE, name, pipe, "Production" if name == best else "Staging",
                               bc.lam, bc.shift)
    return scoring.latest_versions(spark, registry, SERVING_RECIPE)


def batch_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    reqs = _t(spark, folder, "score_requests")
    regs = ensure_serving_models(spark, folder)
    loaded = scoring.load_models(regs)
    return scoring.score_requests(reqs, list(R.SERVING_FIELDS), regs, loaded)


# ------------------------------------------------------------------ recipes

def _lagged_features(spark, folder) -> R.FeatureResult:
    rules = R.hospital_cleaning(R.LAGGED_DROP_PATTERNS, ("facility_id", "score", "hcahps_linear_mean_value", R.TARGET))
    wanted = [("readmissions", R.REFRESH_2025), *[(spec.source, R.REFRESH_2024) for spec in R.LAGGED_PIVOTS],
              ("facilities", R.REFRESH_2024)]
    cleaned = _each_source(
        lambda item: R.clean_source(_t(spark, folder, item[0]).where(F.col("refresh") == item[1]), rules), wanted)
    readm, fac = cleaned[0], cleaned[-1]
    pivots = list(zip(R.LAGGED_PIVOTS, cleaned[1:-1]))
    assembled = R.assemble_hospital(readm, pivots, [fac]).persist()
    return R.build_features(assembled, R.LAGGED_FEATURES)


def train_recipe_models(spark: SparkSession, folder: str, run_id: str = "train") -> DataFrame:
    """Predictions of the clinical and gene recipes' models on their train and test rows; metrics are recorded."""
    clin = _clinical_features(spark, folder)
    f1, p1, e1 = R.train_and_evaluate("clinical", run_id, clin, R.CLINICAL_MODELS)
    gene = _gene_features(spark, folder)
    f2, p2, e2 = R.train_and_evaluate("gene", run_id, gene, R.GENE_MODELS)
    rows = e1.unionByName(e2).persist()
    rows.write.mode("append").parquet(zone_path(spark, "reports", "evaluation"))
    champions = {(row["recipe"], row["model_name"]) for row in rows.where("champion").collect()}
    for recipe, fitted, features_of in (("clinical", f1, clin), ("gene", f2, gene)):
        _save_models(spark, recipe, fitted, features_of, {name for r, name in champions if r == recipe})
    return p1.unionByName(p2)


def _gene_features(spark, folder) -> R.FeatureResult:
    target = F.col(R.GENE_TARGET)
    gene = _t(spark, folder, "gene_expression").where(target.isNotNull() & ~F.isnan(target))  # a target is never filled
    cleaned, _ = clean.clean_table(gene, clean.CleaningRules(sentinels=(), coerce=False))
    matrix = cleaned.dropDuplicates(["measurement_id"]).drop("gene_id", "sample_id")
    return R.build_features(matrix, R.GENE_FEATURES)


def _save_models(spark, recipe: str, fitted: dict, fr: R.FeatureResult, champions: set[str]) -> None:
    """Registers every trained model; the run's champion goes to production."""
    power, shift = (fr.boxcox.lam, fr.boxcox.shift) if fr.boxcox else (None, 0.0)
    for name, model in fitted.items():
        scoring.register_model(spark, zone_path(spark, "registry"), recipe, name, model, "Production" if name in champions else "Staging", power, shift)


def _explore(spark, recipe: str, fr: R.FeatureResult) -> None:
    """Variance explained, the k-means sweep and the profile of its best clusters, from the training rows."""
    train = fr.matrix.where(F.col("split") == "train")
    scaled = explore.scaled_matrix(train, fr.predictors).persist()
    report = lambda df, name: df.write.mode("overwrite").parquet(zone_path(spark, "reports", recipe, name))
    report(explore.pca_variance(scaled, fr.predictors), "pca")
    sweep, info = explore.kmeans_sweep(scaled, fr.predictors, key=fr.key)
    report(sweep, "kmeans")
    if info["best_k"]:
        labelled = explore.assign_clusters(scaled.select(*fr.predictors, fr.target), fr.predictors, info["centers"][info["best_k"]])
        report(explore.cluster_profile(labelled, "_c", fr.target), "clusters")
    scaled.unpersist()


def _recipe_run(spark, recipe, run_id, fr, specs, fail=False, drift_rows: DataFrame | None = None):
    """Explore, train, save and evaluate; evaluation rows hold the test error's interval and whether the data drifted."""
    _explore(spark, recipe, fr)
    fitted, preds, evaluation = R.train_and_evaluate(recipe, run_id, fr, specs)
    drifted = drift_rows.agg(F.max("dataset_drift")).first()[0] if drift_rows is not None else None
    interval = evaluate.bootstrap_rmse_ci(preds).select(*evaluate.MODEL_KEYS, F.col("lower").alias("rmse_lower"), F.col("upper").alias("rmse_upper"))
    evaluation = evaluation.join(interval, evaluate.MODEL_KEYS, "left").withColumn("dataset_drift", F.lit(drifted).cast("boolean")).persist()
    evaluation.write.mode("append").parquet(zone_path(spark, "reports", recipe, "evaluation"))
    _save_models(spark, recipe, fitted, fr, {row["model_name"] for row in evaluation.where("champion").collect()})
    if fail:
        evaluate.raise_on_failed_runs(evaluation)
    return evaluation


def run_clinical_recipe(spark: SparkSession, folder: str, run_id: str = "clinical", fail: bool = False) -> DataFrame:
    """Ingest, validate, profile, clean, assemble, features, benchmark, drift, exploration, six models and gate.

    With ``fail``, broken validation rules stop the run before training, and failed models after it.
    """
    landing.ingest_landing(_t(spark, folder, "landing_files"), zone_path(spark, "raw", "landing"),
                           zone_path(spark, "lineage", "ingest"), run_id)
    validate_raw_sources(spark, folder, fail)
    profile_raw_sources(spark, folder, ["readmissions", "survey_answers"])
    fr = _clinical_features(spark, folder)
    snapshots.create_benchmark(fr.matrix, zone_path(spark, "benchmark", "clinical"), run_id)
    return _recipe_run(spark, "clinical", run_id, fr, R.CLINICAL_MODELS, fail, drift_report_run(spark, folder))


def run_lagged_recipe(spark: SparkSession, folder: str, run_id: str = "lagged", fail: bool = False) -> DataFrame:
    """2024 predictors against the 2025 target: ingest, validate, features, drift, exploration, three models and gate."""
    landing.ingest_landing(_t(spark, folder, "landing_files"), zone_path(spark, "raw", "landing"),
                           zone_path(spark, "lineage", "ingest"), run_id)
    validate_raw_sources(spark, folder, fail)
    fr = _lagged_features(spark, folder)
    return _recipe_run(spark, "lagged", run_id, fr, R.LAGGED_MODELS, fail, drift_report_run(spark, folder))


def run_gene_recipe(spark: SparkSession, folder: str, run_id: str = "gene") -> DataFrame:
    """Validate, profile, clean, features, ridge and boosted trees, gate."""
    gene = _t(spark, folder, "gene_expression")
    validate.validate_sources({"gene_expression": gene},
                              {"gene_expression": validate.SourceRules(("gene_id", R.GENE_TARGET),
                                                                       {R.GENE_TARGET: (0.0, None)}, 1)}) \
        .write.mode("overwrite").parquet(zone_path(spark, "reports", "gene", "validation"))
    for name, report in profile.profile_source(gene, "gene_expression").items():
        report.write.mode("overwrite").parquet(zone_path(spark, "reports", "profile", "gene_expression", name))
    fr = _gene_features(spark, folder)
    return _recipe_run(spark, "gene", run_id, fr, R.GENE_MODELS)


# ------------------------------------------------------------------ streaming

def _stream_folder(spark, kind: str, source: str) -> str:
    """Output and checkpoint of a stream belong to one source, so that no other input's rows come along."""
    return zone_path(spark, "stream", kind, hashlib.md5(source.encode()).hexdigest())


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the requests that arrived since the last call, and returns all scores of this table."""
    regs = ensure_serving_models(spark, folder)
    source = f"{folder.rstrip('/')}/score_requests.parquet"
    out = _stream_folder(spark, "scores", source)
    score_stream(spark, source, regs, list(R.SERVING_FIELDS), out + "/rows", out + "/checkpoint")
    return spark.read.parquet(out + "/rows").drop("batch_id")


def stream_ingest_landing(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Lands the files that arrived since the last call, and returns the manifest of this table."""
    source = f"{folder.rstrip('/')}/landing_files.parquet"
    out = _stream_folder(spark, "landing", source)
    ingest_stream(spark, source, out + "/raw", out + "/manifest", out + "/checkpoint", run_id or landing.default_run_id())
    return spark.read.parquet(out + "/manifest").drop("batch_id")


def score_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay of score requests per model and minute, brought up to date with the requests that arrived since the last call."""
    source = f"{folder.rstrip('/')}/score_requests.parquet"
    out = _stream_folder(spark, "latency", source)
    latency_stream(spark, source, out + "/rows", out + "/checkpoint")
    return read_latency(spark, out + "/rows")
