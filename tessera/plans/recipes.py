"""The three shipped recipes as plain compositions of the operators.

* clinical: the 2024 pneumonia readmission ratio predicted from the same year's
  patient-survey scores (spine + one pivot), Box-Cox target, six models.
* lagged: the 2025 ratio predicted from 2024 survey, care, outcome and infection
  measures plus the facility directory (four pivots and a direct join), three models.
* gene: gene expression predicted from gene and sample attributes (one source), two models.

A recipe run is one Spark application: sources -> validation -> cleaning -> assembly ->
features -> training -> gate -> champion, with exploration, drift and a benchmark refresh
as optional steps. Every table stays distributed; only statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import MISSING_TOKENS, RECIPE_SENTINELS, col_of, safe_name
from tessera.operators import assemble, clean, evaluate, features, models
from tessera.operators.validate import SourceRules

TARGET = "excess_readmission_ratio"
KEY = "facility_key"
PN_MEASURE = "READM-30-PN-HRRP"
REFRESH_2024 = "2024-10-30"
REFRESH_2025 = "2025-11-26"

# Metadata column patterns the hospital recipes drop at cleaning (names in snake case).
CLINICAL_DROP_PATTERNS = ("footnote", "start_date", "end_date", "facility_name")
LAGGED_DROP_PATTERNS = ("footnote", "start_date", "end_date", "facility_name", "address", "city_town",
                        "zip_code", "county_parish", "telephone_number")

# Columns the target is derived from, the join key and filter column (dropped before modelling),
# plus the bookkeeping columns of the landed tables.
LEAKAGE_COLUMNS = ("facility_id", "measure_name", "number_of_readmissions", "predicted_readmission_rate",
                   "expected_readmission_rate")
BOOKKEEPING_COLUMNS = ("facility_key", "refresh", "fiscal_year", "line_no")

GENE_PREDICTORS = ("gc_content", "transcript_length", "promoter_cpg", "copy_number", "methylation_beta")
GENE_TARGET = "expression_level"

# Survey topics of the clinical recipe and the request fields that carry them at scoring time.
SERVING_FIELDS = {
    "nurse_communication": "Nurses listened and explained",
    "doctor_communication": "Doctors listened and explained",
    "staff_help": "Help came quickly when asked",
    "medicines_explained": "Staff described new medicines",
    "discharge_information": "Discharge instructions were clear",
    "care_transition": "Patient understood care after leaving",
    "cleanliness": "Room and bathroom were kept clean",
    "quietness": "Area near the room was quiet at night",
    "hospital_rating": "Overall rating of the hospital",
    "recommend": "Would recommend the hospital",
    "state_frequency": "state",
}

CLINICAL_MODELS = [
    models.ModelSpec("ols_baseline", "ols", {}),
    models.ModelSpec("elastic_net", "elastic_net", {"alpha": 0.01, "l1_ratio": 0.5, "max_iter": 2000}),
    models.ModelSpec("ridge_l2", "ridge", {"alpha": 1.0, "fit_intercept": True}),
    models.ModelSpec("lasso_l1", "lasso", {"alpha": 0.001, "max_iter": 2000}),
    models.ModelSpec("random_forest", "random_forest", {"n_estimators": 100, "max_features": 7, "random_state": 42}),
    models.ModelSpec("lightgbm_gbm", "gbm", {"n_estimators": 100, "learning_rate": 0.05, "max_depth": 7,
                                             "min_child_samples": 20, "colsample_bytree": 0.8, "random_state": 42}),
]
LAGGED_MODELS = [
    models.ModelSpec("elastic_net", "elastic_net", {"alpha": 0.01, "l1_ratio": 0.5, "max_iter": 2000}),
    models.ModelSpec("random_forest", "random_forest", {"n_estimators": 100, "max_features": "sqrt", "random_state": 42}),
    models.ModelSpec("lightgbm_gbm", "gbm", {"n_estimators": 100, "learning_rate": 0.05, "max_depth": 7,
                                             "min_child_samples": 20, "colsample_bytree": 0.8, "random_state": 42}),
]
GENE_MODELS = [
    models.ModelSpec("ridge_baseline", "ridge", {"alpha": 1.0}),
    models.ModelSpec("lightgbm_gbm", "gbm", {"n_estimators": 100, "learning_rate": 0.05, "max_depth": 6, "random_state": 42}),
]

# Validation rules of the hospital sources (the readmission minimum is the clinical recipe's).
HOSPITAL_RULES = {
    "readmissions": SourceRules(required=("facility_id", "measure_name"), bounds={TARGET: (0.0, 5.0)}, min_rows=1000),
    "survey_answers": SourceRules(required=("facility_id", "hcahps_question"),
                                  bounds={"hcahps_linear_mean_value": (0.0, 100.0)}, min_rows=1000),
    "care_measures": SourceRules(required=("facility_id", "measure_id"), min_rows=1000),
    "outcome_measures": SourceRules(required=("facility_id", "measure_id"), min_rows=1000),
    "infection_measures": SourceRules(required=("facility_id", "measure_id"), min_rows=1000),
    "facilities": SourceRules(required=("facility_id",), min_rows=1000),
}
HOSPITAL_SOURCES = tuple(HOSPITAL_RULES)


@dataclass
class PivotSpec:
    source: str
    measure_column: str
    value_column: str
    measure_filter: str = ""
    strip_suffix: str = ""


SURVEY_PIVOT = PivotSpec("survey_answers", "hcahps_question", "hcahps_linear_mean_value",
                         "linear mean score", " - linear mean score")
LAGGED_PIVOTS = (
    SURVEY_PIVOT,
    PivotSpec("care_measures", "measure_id", "score"),
    PivotSpec("outcome_measures", "measure_id", "score"),
    PivotSpec("infection_measures", "measure_id", "score", "_SIR"),
)


@dataclass
class FeatureConfig:
    target: str
    key: str
    encoding: Mapping[str, str] = field(default_factory=dict)
    drop_columns: Sequence[str] = ()
    nzv_threshold: float = 0.95
    boxcox: bool = False
    vif_threshold: float | None = None
    scale: bool = True
    ratio: float = 0.8
    seed: int = 42


CLINICAL_FEATURES = FeatureConfig(TARGET, KEY, {"state": "frequency"}, LEAKAGE_COLUMNS + BOOKKEEPING_COLUMNS,
                                  boxcox=True, ratio=0.81)
LAGGED_FEATURES = FeatureConfig(TARGET, KEY, {"state": "frequency", "hospital_type": "frequency",
                                              "hospital_ownership": "frequency", "emergency_services": "label",
                                              "ehr_interoperability": "label", "birthing_friendly": "label"},
                                LEAKAGE_COLUMNS + BOOKKEEPING_COLUMNS, boxcox=True, ratio=0.80)
GENE_FEATURES = FeatureConfig(GENE_TARGET, "measurement_id", {}, ("measurement_id",), ratio=0.80)


def hospital_cleaning(patterns: Sequence[str], protect: Sequence[str]) -> clean.CleaningRules:
    return clean.CleaningRules(sentinels=RECIPE_SENTINELS, protect=tuple(protect), drop_patterns=tuple(patterns))


def clean_source(df: DataFrame, rules: clean.CleaningRules) -> DataFrame:
    cleaned, _ = clean.clean_table(df, rules)
    return cleaned


def assemble_hospital(spine_rows: DataFrame, pivots: Sequence[tuple[PivotSpec, DataFrame]],
                      direct: Sequence[DataFrame] = ()) -> DataFrame:
    """Spine (first pneumonia row per facility) left-joined to pivots and direct sides."""
    spine = assemble.spine_select(assemble.with_key(spine_rows, "facility_id"), KEY, "line_no", "measure_name", PN_MEASURE)
    sides = []
    for spec, df in pivots:
        # some measure names end in a stray blank
        df = df.withColumn(spec.measure_column, F.rtrim(col_of(spec.measure_column)))
        wide, _ = assemble.pivot_measures(assemble.with_key(df, "facility_id"), KEY, spec.measure_column, spec.value_column,
                                          "line_no", spec.measure_filter, spec.strip_suffix)
        sides.append(wide)
    out = assemble.spine_left_join(spine, sides, KEY)
    for side in direct:
        out = assemble.direct_join(out, assemble.with_key(side, "facility_id"), KEY, "line_no")
    return out


@dataclass
class FeatureResult:
    matrix: DataFrame
    predictors: list[str]
    target: str
    key: str
    boxcox: features.BoxCoxFit | None
    scale: dict
    decisions: dict


def build_features(assembled: DataFrame, cfg: FeatureConfig) -> FeatureResult:
    """Encode -> drop leakage -> near-constant filter -> fill -> Box-Cox -> VIF -> scale -> split.

    Encoders, medians, the power and the scaler are fit on all modelling rows before the
    split, as the recipes specify. The result keeps the row key and a ``split`` column.
    """
    df = assembled.withColumn("_row_key", col_of(cfg.key))
    df = features.encode_columns(df, cfg.encoding)
    drop = [c for c in cfg.drop_columns if c != "_row_key"]
    df = features.drop_leakage(df, drop, cfg.target)
    if isinstance(dict(df.dtypes)[cfg.target], str) and dict(df.dtypes)[cfg.target] == "string":
        df = df.withColumn(cfg.target, F.trim(col_of(cfg.target)).try_cast("double"))
    df = df.persist()
    nzv = features.nzv_decisions(df, cfg.nzv_threshold, exclude=[cfg.target, "_row_key"]).collect()
    df = df.drop(*[r["column_name"] for r in nzv if r["dropped"]])
    fill = features.fill_non_finite_decisions(df, exclude=["_row_key"]).collect()
    df = features.apply_fill_non_finite(df, fill)
    bc = None
    if cfg.boxcox:
        bc = features.boxcox_fit(df, cfg.target)
        df = df.withColumn(cfg.target, features.boxcox_apply(col_of(cfg.target), bc))
    predictors = [c for c, t in df.dtypes if c not in (cfg.target, "_row_key") and t not in ("string", "boolean")]
    vif = []
    if cfg.vif_threshold is not None and len(predictors) > 1:
        g, _ = features.gram_matrix(df, predictors)
        vif = features.vif_prune_order(g, predictors, cfg.vif_threshold)
        dropped = {n for n, step, _ in vif if step is not None}
        df = df.drop(*dropped)
        predictors = [p for p in predictors if p not in dropped]
    stats = features.scale_stats(df, predictors) if cfg.scale else {}
    if cfg.scale:
        df = features.apply_scale(df, stats)
    df, safe = models.safe_features(df.select("_row_key", *predictors, cfg.target), predictors)
    split = features.train_test_split(df, "_row_key", cfg.ratio, cfg.seed)
    return FeatureResult(split, safe, cfg.target, "_row_key", bc, stats,
                         {"nzv": nzv, "fill": fill, "vif": vif, "names": dict(zip(safe, predictors))})


def train_and_evaluate(recipe: str, run_id: str, fr: FeatureResult, specs: Sequence[models.ModelSpec],
                       thresholds: Mapping[str, tuple[float | None, float | None]] = evaluate.RECIPE_THRESHOLDS):
    """Fit every model on the train split; predictions and one evaluation row per model."""
    fitted, preds = models.train_models(specs, fr.matrix, fr.predictors, fr.target, fr.key)
    preds = preds.select(F.lit(recipe).alias("recipe"), F.lit(run_id).alias("run_id"), "*")
    spark = fr.matrix.sparkSession
    evaluation = evaluate.evaluation_rows(preds, evaluate.thresholds_frame(spark, thresholds))
    return fitted, preds, evaluation


def gene_matrix(gene: DataFrame) -> DataFrame:
    """One row per measurement, complete predictors and target (null and NaN left out)."""
    df = gene.dropDuplicates(["measurement_id"])
    cond = F.lit(True)
    for c in (*GENE_PREDICTORS, GENE_TARGET):
        v = col_of(c).cast("double")
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return df.where(cond)


def serving_matrix(readmissions: DataFrame, survey: DataFrame, refresh: str = REFRESH_2024) -> DataFrame:
    """Clinical rows with the request field names: survey topics, state frequency and the target."""
    spine_rows = readmissions.where(F.col("refresh") == refresh)
    pivot_rows = survey.where(F.col("refresh") == refresh).withColumn(
        "hcahps_question", F.rtrim(F.col("hcahps_question")))
    assembled = assemble_hospital(spine_rows, [(SURVEY_PIVOT, pivot_rows)])
    assembled = features.encode_columns(assembled, {"state": "frequency"})
    cols = []
    for field_name, source in SERVING_FIELDS.items():
        cols.append((col_of(source).cast("double") if source in assembled.columns else F.lit(None).cast("double")).alias(field_name))
    target = F.trim(col_of(TARGET)).try_cast("double")
    from tessera.functions.text import to_number
    return assembled.select(col_of(KEY), *cols, to_number(TARGET).alias(TARGET)).where(target.isNotNull())


def safe(names: Sequence[str]) -> list[str]:
    return [safe_name(n) for n in names]


def string_type(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


__all__ = ["MISSING_TOKENS"]
