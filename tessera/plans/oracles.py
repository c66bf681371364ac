"""DuckDB SQL stating what jobs return, over the same tables registered as views by name.

Each constant is named for what it computes; ``ORACLE_SQL`` maps job names to them. They
are independent statements of the rules (number literals, join keys, first rows, gates),
used by the tests to check the Spark jobs.
"""

# a number literal as DOUBLE, else NULL
_NUM = ("(CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        "THEN TRY_CAST(trim({x}) AS DOUBLE) END)")
# an integral facility id as BIGINT, else NULL
_KEY = ("(CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+(\\.0*)?\\s*') "
        "THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END)")
_MISSING = "('Not Available', 'Too Few to Report', 'Not Applicable', 'N/A')"


def num(x: str) -> str:
    return _NUM.format(x=x)


def key(x: str) -> str:
    return _KEY.format(x=x)


SENTINEL_TO_NULL_SQL = """
SELECT * REPLACE (
  {cols}
) FROM survey_answers
""".format(cols=",\n  ".join(
    f"CASE WHEN {c} IN ('Not Available', 'Too Few to Report', 'Not Applicable') THEN NULL ELSE {c} END AS {c}"
    for c in ["facility_id", "facility_name", "address", "city_town", "state", "zip_code", "county_parish",
              "telephone_number", "hcahps_measure_id", "hcahps_question", "hcahps_answer_description",
              "patient_survey_star_rating", "hcahps_answer_percent", "hcahps_linear_mean_value",
              "number_of_completed_surveys", "survey_response_rate_percent", "footnote", "start_date", "end_date",
              "refresh"]))

CHECK_REQUIRED_SQL = f"""
SELECT 'readmissions' AS source, 'facility_id' AS column_name, TRUE AS present,
       count(*) FILTER (WHERE facility_id IS NULL OR facility_id IN {_MISSING}) AS n_missing,
       count(*) FILTER (WHERE facility_id IS NULL OR facility_id IN {_MISSING}) = 0 AS passed FROM readmissions
UNION ALL
SELECT 'readmissions', 'measure_name', TRUE,
       count(*) FILTER (WHERE measure_name IS NULL OR measure_name IN {_MISSING}),
       count(*) FILTER (WHERE measure_name IS NULL OR measure_name IN {_MISSING}) = 0 FROM readmissions
UNION ALL
SELECT 'survey_answers', 'facility_id', TRUE,
       count(*) FILTER (WHERE facility_id IS NULL OR facility_id IN {_MISSING}),
       count(*) FILTER (WHERE facility_id IS NULL OR facility_id IN {_MISSING}) = 0 FROM survey_answers
UNION ALL
SELECT 'survey_answers', 'hcahps_question', TRUE,
       count(*) FILTER (WHERE hcahps_question IS NULL OR hcahps_question IN {_MISSING}),
       count(*) FILTER (WHERE hcahps_question IS NULL OR hcahps_question IN {_MISSING}) = 0 FROM survey_answers
"""


def _bounds(source: str, col: str, lo, hi) -> str:
    present = f"({col} IS NOT NULL AND {col} NOT IN {_MISSING})"
    n = num(col)
    below = f"{n} < {lo}" if lo is not None else "FALSE"
    above = f"{n} > {hi}" if hi is not None else "FALSE"
    return f"""
SELECT '{source}' AS source, '{col}' AS column_name,
       count(*) FILTER (WHERE {present} AND {n} IS NULL) AS n_unparsable,
       count(*) FILTER (WHERE {present} AND {below}) AS n_below,
       count(*) FILTER (WHERE {present} AND {above}) AS n_above,
       count(*) FILTER (WHERE {present} AND ({n} IS NULL OR {below} OR {above})) = 0 AS passed
FROM {source}"""


CHECK_BOUNDS_SQL = " UNION ALL ".join([
    _bounds("readmissions", "excess_readmission_ratio", 0.0, 5.0),
    _bounds("survey_answers", "hcahps_linear_mean_value", 0.0, 100.0),
    _bounds("survey_answers", "survey_response_rate_percent", 0.0, None),
])

CHECK_MIN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS source, count(*) AS n_rows, {m}::BIGINT AS min_rows, count(*) >= {m} AS passed FROM {s}"
    for s, m in [("readmissions", 100), ("survey_answers", 1000), ("care_measures", 1000), ("outcome_measures", 1000),
                 ("infection_measures", 1000), ("facilities", 1000)])

_RULES = {
    "readmissions": (["facility_id", "measure_name"], ("excess_readmission_ratio", 0.0, 5.0)),
    "survey_answers": (["facility_id", "hcahps_question"], ("hcahps_linear_mean_value", 0.0, 100.0)),
    "care_measures": (["facility_id", "measure_id"], None),
    "outcome_measures": (["facility_id", "measure_id"], None),
    "infection_measures": (["facility_id", "measure_id"], None),
    "facilities": (["facility_id"], None),
}


def _validate_source(source: str) -> str:
    req, bound = _RULES[source]
    parts = [f"SELECT '{source}' AS source, 'min_rows' AS rule, NULL::VARCHAR AS column_name, "
             f"CASE WHEN count(*) >= 1000 THEN 0 ELSE count(*) END AS n_failed FROM {source}"]
    ok = f"(SELECT count(*) >= 1000 FROM {source})"
    for c in req:
        parts.append(f"SELECT '{source}', 'required', '{c}', count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_MISSING}) "
                     f"FROM {source} HAVING {ok}")
    if bound:
        c, lo, hi = bound
        present = f"({c} IS NOT NULL AND {c} NOT IN {_MISSING})"
        parts.append(f"SELECT '{source}', 'bounds', '{c}', count(*) FILTER (WHERE {present} AND "
                     f"({num(c)} IS NULL OR {num(c)} < {lo} OR {num(c)} > {hi})) FROM {source} HAVING {ok}")
    return " UNION ALL ".join(parts)


VALIDATE_RAW_SOURCES_SQL = "SELECT *, n_failed = 0 AS passed FROM (" + " UNION ALL ".join(
    _validate_source(s) for s in _RULES) + ")"

PROFILE_HISTOGRAM_SQL = """
WITH v AS (
  SELECT col AS column_name, val FROM (
    UNPIVOT (SELECT gc_content, transcript_length::DOUBLE AS transcript_length, promoter_cpg, copy_number,
                    methylation_beta, expression_level FROM gene_expression)
    ON COLUMNS(*) INTO NAME col VALUE val)
  WHERE val IS NOT NULL AND NOT isnan(val) AND NOT isinf(val)
), e AS (
  SELECT column_name, min(val) AS lo, max(val) AS hi, (max(val) - min(val)) / 10 AS w FROM v GROUP BY 1
), b AS (
  SELECT v.column_name, CASE WHEN e.w = 0 THEN 1 ELSE least(floor((val - e.lo) / e.w)::INT + 1, 10) END AS bin
  FROM v JOIN e USING (column_name)
), grid AS (
  SELECT e.column_name, g.bin, e.lo + (g.bin - 1) * e.w AS lower,
         CASE WHEN g.bin = 10 THEN e.hi ELSE e.lo + g.bin * e.w END AS upper
  FROM e, (SELECT unnest(range(1, 11)) AS bin) g
)
SELECT grid.column_name, grid.bin::INT AS bin, lower, upper, count(b.bin) AS n
FROM grid LEFT JOIN b ON grid.column_name = b.column_name AND grid.bin = b.bin
GROUP BY ALL
"""

PROFILE_NUMERIC_SQL = """
WITH v AS (
  SELECT col AS column_name, CASE WHEN isnan(val) THEN NULL ELSE val END AS val FROM (
    UNPIVOT (SELECT gc_content, transcript_length::DOUBLE AS transcript_length, promoter_cpg, copy_number,
                    methylation_beta, expression_level FROM gene_expression)
    ON COLUMNS(*) INTO NAME col VALUE val)
), m AS (SELECT column_name, quantile_cont(val, 0.5) AS med FROM v GROUP BY 1)
SELECT column_name, count(val) AS n, avg(val) AS mean, stddev_samp(val) AS std, min(val) AS min, max(val) AS max,
       quantile_cont(val, 0.05) AS p05, quantile_cont(val, 0.25) AS p25, quantile_cont(val, 0.5) AS p50,
       quantile_cont(val, 0.75) AS p75, quantile_cont(val, 0.95) AS p95,
       quantile_cont(val, 0.75) - quantile_cont(val, 0.25) AS iqr,
       quantile_cont(abs(val - med), 0.5) AS mad,
       skewness(val) AS skewness, kurtosis(val) AS kurtosis,
       count(*) FILTER (WHERE val = 0) AS n_zero, count(*) FILTER (WHERE val < 0) AS n_negative,
       count(*) FILTER (WHERE isinf(val)) AS n_infinite
FROM v JOIN m USING (column_name) GROUP BY column_name
"""

COERCE_NUMERIC_SQL = """
WITH t AS (
  SELECT COLUMNS(lambda c: c <> 'line_no') FROM care_measures
), u AS (
  SELECT col AS column_name, CASE WHEN val IN ('Not Available', 'Too Few to Report', 'Not Applicable', 'N/A')
                                  THEN NULL ELSE val END AS val
  FROM (UNPIVOT t ON COLUMNS(*) INTO NAME col VALUE val)
)
SELECT column_name, column_name = 'facility_id' AS protected, count(val) AS n_present,
       count(*) FILTER (WHERE regexp_full_match(val, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'))
         AS n_numbers,
       column_name <> 'facility_id' AND
       count(*) FILTER (WHERE regexp_full_match(val, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'))
         > 0.5 * count(val) AS converted
FROM u GROUP BY column_name
"""

DROP_PATTERN_COLUMNS_SQL = """
WITH c AS (SELECT column_name FROM (DESCRIBE survey_answers)),
p AS (SELECT * FROM (VALUES (1, 'Footnote'), (2, 'Start_Date'), (3, 'End_Date'), (4, 'Facility_Name'), (5, 'Address'),
      (6, 'City_Town'), (7, 'ZIP_Code'), (8, 'County_Parish'), (9, 'Telephone_Number')) AS t(pos, pattern))
SELECT column_name, bool_or(pattern IS NOT NULL) AS dropped, arg_min(pattern, pos) AS pattern
FROM c LEFT JOIN p ON contains(lower(column_name), lower(pattern)) GROUP BY column_name
"""

DEDUPLICATE_SQL = """
SELECT * FROM survey_answers
QUALIFY row_number() OVER (PARTITION BY facility_id, hcahps_measure_id, refresh ORDER BY line_no) = 1
"""

NORMALIZE_FACILITY_KEY_SQL = f"""
SELECT facility_id, {key('facility_id')} AS facility_key FROM (SELECT DISTINCT facility_id FROM outcome_measures)
"""

SPINE_SELECT_SQL = f"""
SELECT refresh, {key('facility_id')} AS facility_key, facility_id, line_no, excess_readmission_ratio
FROM readmissions WHERE measure_name = 'READM-30-PN-HRRP'
QUALIFY row_number() OVER (PARTITION BY refresh, {key('facility_id')} ORDER BY line_no) = 1
"""

PIVOT_MEASURES_SQL = f"""
WITH v AS (
  SELECT {key('facility_id')} AS facility_key, measure_id, {num('score')} AS v, line_no
  FROM infection_measures WHERE refresh = '2024-10-30' AND contains(measure_id, '_SIR')
), f AS (
  SELECT facility_key, measure_id, arg_min(v, line_no) AS v FROM v
  WHERE facility_key IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
)
SELECT facility_key,
  {", ".join(f"max(v) FILTER (WHERE measure_id = 'HAI_{i}_SIR') AS HAI_{i}_SIR" for i in range(1, 7))}
FROM f GROUP BY facility_key
"""

_OUTCOMES = ["COMP_HIP_KNEE", "COMP_PSI_A", "COMP_PSI_B", "COMP_PSI_C", "COMP_PSI_D", "COMP_PSI_E", "COMP_PSI_F",
             "COMP_PSI_G", "COMP_PSI_H", "COMP_PSI_COMPOSITE", "MORT_30_AMI", "MORT_30_CABG", "MORT_30_COPD",
             "MORT_30_HF", "MORT_30_PN", "MORT_30_STK"]

_PN_SPINE_2024 = f"""
  SELECT {key('facility_id')} AS facility_key, * FROM readmissions
  WHERE refresh = '2024-10-30' AND measure_name = 'READM-30-PN-HRRP'
  QUALIFY row_number() OVER (PARTITION BY {key('facility_id')} ORDER BY line_no) = 1
"""

SPINE_LEFT_JOIN_SQL = f"""
WITH s AS ({_PN_SPINE_2024}),
v AS (
  SELECT {key('facility_id')} AS facility_key, measure_id, {num('score')} AS v, line_no
  FROM outcome_measures WHERE refresh = '2024-10-30'
), f AS (
  SELECT facility_key, measure_id, arg_min(v, line_no) AS v FROM v
  WHERE facility_key IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT facility_key, {", ".join(f"max(v) FILTER (WHERE measure_id = '{m}') AS {m}" for m in _OUTCOMES)}
  FROM f GROUP BY facility_key
)
SELECT s.facility_key, {num('s.excess_readmission_ratio')} AS excess_readmission_ratio,
       {", ".join(f"w.{m}" for m in _OUTCOMES)}
FROM s LEFT JOIN w ON s.facility_key = w.facility_key
"""

DIRECT_JOIN_SQL = f"""
WITH s AS ({_PN_SPINE_2024}),
d AS (
  SELECT {key('facility_id')} AS facility_key, hospital_type, hospital_ownership, emergency_services, overall_rating
  FROM facilities WHERE refresh = '2024-10-30' AND {key('facility_id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {key('facility_id')} ORDER BY line_no) = 1
)
SELECT s.facility_key, s.state, d.hospital_type, d.hospital_ownership, d.emergency_services, d.overall_rating
FROM s LEFT JOIN d ON s.facility_key = d.facility_key
"""

CONCAT_SOURCES_SQL = """
SELECT * FROM care_measures UNION ALL BY NAME SELECT * FROM outcome_measures
"""

LAGGED_JOIN_SQL = f"""
WITH s AS (
  SELECT fiscal_year, {key('facility_id')} AS facility_key, {num('excess_readmission_ratio')} AS excess_readmission_ratio
  FROM readmissions WHERE measure_name = 'READM-30-PN-HRRP'
  QUALIFY row_number() OVER (PARTITION BY fiscal_year, {key('facility_id')} ORDER BY line_no) = 1
), m AS (
  SELECT {key('facility_id')} AS facility_key,
         CASE refresh WHEN '2024-10-30' THEN 2024 WHEN '2025-11-26' THEN 2025 END AS fy,
         arg_min({num('score')}, line_no) AS v
  FROM outcome_measures WHERE measure_id = 'MORT_30_PN' AND {num('score')} IS NOT NULL GROUP BY 1, 2
), h AS (
  SELECT {key('facility_id')} AS facility_key,
         CASE refresh WHEN '2024-10-30' THEN 2024 WHEN '2025-11-26' THEN 2025 END AS fy,
         arg_min({num('score')}, line_no) AS v
  FROM infection_measures WHERE measure_id = 'HAI_1_SIR' AND {num('score')} IS NOT NULL GROUP BY 1, 2
)
SELECT s.fiscal_year, s.facility_key, s.excess_readmission_ratio, m.v AS prior_mort_30_pn, h.v AS prior_hai_1_sir
FROM s
LEFT JOIN m ON m.facility_key = s.facility_key AND m.fy = s.fiscal_year - 1
LEFT JOIN h ON h.facility_key = s.facility_key AND h.fy = s.fiscal_year - 1
"""

FREQUENCY_ENCODE_SQL = """
SELECT column_name, value, CASE WHEN value IS NULL THEN 0 ELSE n END AS code FROM (
  SELECT column_name, value, count(*) AS n FROM (
    SELECT 'state' AS column_name, state AS value FROM facilities
    UNION ALL SELECT 'hospital_type', hospital_type FROM facilities
    UNION ALL SELECT 'hospital_ownership', hospital_ownership FROM facilities
  ) GROUP BY column_name, value)
"""

LABEL_ENCODE_SQL = """
SELECT column_name, value, (dense_rank() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1)::INT AS code
FROM (SELECT DISTINCT * FROM (
  SELECT 'emergency_services' AS column_name, coalesce(emergency_services, 'nan') AS value FROM facilities
  UNION ALL SELECT 'ehr_interoperability', coalesce(ehr_interoperability, 'nan') FROM facilities
  UNION ALL SELECT 'birthing_friendly', coalesce(birthing_friendly, 'nan') FROM facilities))
"""

DROP_LEAKAGE_SQL = """
SELECT facility_name, state, number_of_discharges, footnote, excess_readmission_ratio, start_date, end_date,
       refresh, fiscal_year, line_no
FROM readmissions
WHERE regexp_full_match(excess_readmission_ratio, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
"""

NZV_FILTER_SQL = """
WITH t AS (SELECT COLUMNS(*)::VARCHAR FROM facilities),
u AS (SELECT col AS column_name, val FROM (UNPIVOT t ON COLUMNS(*) INTO NAME col VALUE val)),
c AS (SELECT column_name, val, count(*) AS n FROM u GROUP BY 1, 2)
SELECT column_name, max(n) / sum(n) AS top_share, max(n) / sum(n) >= 0.95 AS dropped FROM c GROUP BY 1
"""

_SCALED = ["gc_content", "transcript_length", "promoter_cpg", "copy_number", "methylation_beta"]



def _is_nan(c: str) -> str:
    """NaN test on a scanned column by its text form: DuckDB may fold ``isnan`` away using
    Parquet statistics that do not record NaN."""
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) FILTER (WHERE NOT {_is_nan(c)}) AS m_{c}, stddev_pop({c}) FILTER (WHERE NOT {_is_nan(c)}) AS s_{c}"
    for c in _SCALED) + " FROM gene_expression) SELECT measurement_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {_is_nan(c)} THEN NULL WHEN s_{c} = 0 THEN 0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in _SCALED) + " FROM gene_expression, s"

TRAIN_TEST_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT measurement_id FROM gene_expression),
h AS (SELECT measurement_id, ('0x' || substr(md5('42:' || measurement_id::VARCHAR), 1, 8))::BIGINT AS h FROM ids),
n AS (SELECT ceil((1.0::DOUBLE - 0.8::DOUBLE) * count(*)::DOUBLE) AS k FROM ids)
SELECT measurement_id, CASE WHEN row_number() OVER (ORDER BY h, measurement_id) <= (SELECT k FROM n)
                            THEN 'test' ELSE 'train' END AS split
FROM h
"""

_METRICS = """
  SELECT recipe, run_id, model_name, split, count(*) AS n, avg((y_pred - y_true) ^ 2) AS mse,
         sqrt(avg((y_pred - y_true) ^ 2)) AS rmse,
         CASE WHEN isnan(avg((y_pred - y_true) ^ 2)) THEN 'NaN'::DOUBLE
              WHEN var_pop(y_true) > 0 THEN 1 - avg((y_pred - y_true) ^ 2) / var_pop(y_true)
              WHEN max(abs(y_pred - y_true)) = 0 THEN 1.0 ELSE 0.0 END AS r2
  FROM model_predictions GROUP BY ALL
"""

REGRESSION_METRICS_SQL = _METRICS

ERROR_METRICS_SQL = """
SELECT recipe, run_id, model_name, count(*) AS n, avg(abs(y_pred - y_true)) AS mae,
       avg(abs(y_pred - y_true) / greatest(abs(y_true), 2.220446049250313e-16)) AS mape,
       max(abs(y_pred - y_true)) AS max_error, sum(y_true) AS target_sum, avg(y_true) AS target_mean
FROM model_predictions WHERE split = 'test' GROUP BY ALL
"""

_GATED = f"""
  WITH m AS ({_METRICS}),
  w AS (
    SELECT recipe, run_id, model_name,
           max(rmse) FILTER (WHERE split = 'test') AS test_rmse, max(r2) FILTER (WHERE split = 'test') AS test_r2,
           max(rmse) FILTER (WHERE split = 'train') AS train_rmse, max(r2) FILTER (WHERE split = 'train') AS train_r2
    FROM m GROUP BY ALL
  ), pos AS (SELECT recipe, run_id, model_name, min(model_position) AS model_position FROM model_predictions GROUP BY ALL),
  th AS (SELECT * FROM (VALUES ('clinical', 0.0, 0.10), ('gene', 0.0, NULL), ('lagged', NULL, NULL))
         AS t(recipe, min_r2, max_rmse)),
  g AS (
    SELECT w.*, pos.model_position,
      CASE WHEN test_rmse IS NULL OR isnan(test_rmse) OR isinf(test_rmse) OR isnan(test_r2) OR isinf(test_r2) THEN 'error'
           WHEN min_r2 IS NOT NULL AND test_r2 < min_r2 THEN 'rejected'
           WHEN max_rmse IS NOT NULL AND test_rmse > max_rmse THEN 'rejected'
           ELSE 'registered' END AS status
    FROM w JOIN pos USING (recipe, run_id, model_name) LEFT JOIN th USING (recipe)
  )
"""

QUALITY_GATE_SQL = _GATED + """
SELECT g.recipe, run_id, model_name, test_r2, test_rmse, status,
  CASE WHEN test_rmse IS NULL OR isnan(test_rmse) OR isinf(test_rmse) THEN 'test_rmse is missing or not finite'
       WHEN isnan(test_r2) OR isinf(test_r2) THEN 'test_r2 is not finite'
       WHEN min_r2 IS NOT NULL AND test_r2 < min_r2 THEN 'test_r2 below minimum ' || min_r2::VARCHAR
       WHEN max_rmse IS NOT NULL AND test_rmse > max_rmse THEN 'test_rmse above maximum ' || max_rmse::VARCHAR
  END AS reason
FROM g LEFT JOIN th ON g.recipe = th.recipe
"""

RUN_CHAMPION_SQL = _GATED + """
SELECT recipe, run_id,
       arg_min(model_name, (test_rmse, model_position)) FILTER (WHERE status = 'registered') AS champion,
       min(test_rmse) FILTER (WHERE status = 'registered') AS champion_rmse,
       count(*) FILTER (WHERE status = 'registered')::INT AS n_registered
FROM g GROUP BY ALL
"""

EVALUATE_REGISTER_MODELS_SQL = _GATED + """
, c AS (SELECT recipe, run_id, arg_min(model_name, (test_rmse, model_position)) FILTER (WHERE status = 'registered') AS ch
        FROM g GROUP BY ALL)
SELECT g.recipe, g.run_id, g.model_name, status, test_rmse, test_r2, train_rmse, train_r2,
       coalesce(c.ch = g.model_name, FALSE) AS champion
FROM g LEFT JOIN c USING (recipe, run_id)
"""

BASELINE_LIFT_SQL = f"""
WITH m AS ({_METRICS}),
w AS (SELECT recipe, run_id, model_name, max(rmse) FILTER (WHERE split = 'test') AS te,
             max(rmse) FILTER (WHERE split = 'train') AS tr FROM m GROUP BY ALL),
s AS (SELECT recipe, run_id, model_name, stddev_pop(y_true) AS sigma_y FROM model_predictions WHERE split = 'test' GROUP BY ALL)
SELECT w.recipe, w.run_id, w.model_name, s.sigma_y,
       CASE WHEN s.sigma_y IS NOT NULL AND NOT isnan(s.sigma_y) AND te IS NOT NULL AND NOT isnan(te) AND s.sigma_y <> 0
            THEN (s.sigma_y - te) / s.sigma_y END AS lift,
       CASE WHEN te IS NOT NULL AND NOT isnan(te) AND tr IS NOT NULL AND NOT isnan(tr) AND tr <> 0
            THEN (te - tr) / tr END AS overfit_gap
FROM w LEFT JOIN s USING (recipe, run_id, model_name)
"""

INVERSE_BOXCOX_SQL = """
SELECT recipe, run_id, model_name, row_key, y_pred,
       CASE WHEN y_pred IS NULL THEN NULL WHEN isnan(y_pred) THEN 'NaN'::DOUBLE
            WHEN y_pred * -0.3 + 1 <= 0 THEN NULL
            ELSE greatest(pow(y_pred * -0.3 + 1, 1 / -0.3) - 0.5, 0) END AS original
FROM model_predictions
"""

CLUSTER_PROFILE_SQL = f"""
WITH s AS ({_PN_SPINE_2024}),
d AS (
  SELECT {key('facility_id')} AS facility_key, hospital_type FROM facilities
  WHERE refresh = '2024-10-30' AND {key('facility_id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {key('facility_id')} ORDER BY line_no) = 1
), g AS (
  SELECT d.hospital_type AS cluster, count(*) AS size, avg({num('s.excess_readmission_ratio')}) AS target_mean
  FROM s LEFT JOIN d ON s.facility_key = d.facility_key GROUP BY 1
)
SELECT cluster, size, target_mean,
       CASE WHEN cluster IS NOT DISTINCT FROM (SELECT arg_min(cluster, (target_mean, cluster)) FROM g
                                               WHERE target_mean IS NOT NULL) AND target_mean IS NOT NULL
            THEN 'high_performance' ELSE 'low_performance' END AS profile
FROM g
"""

STAGE_LINEAGE_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS source, refresh, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {s}))::INT AS n_columns "
    f"FROM {s} GROUP BY refresh"
    for s in ["readmissions", "survey_answers", "care_measures", "outcome_measures", "infection_measures", "facilities"])

PREVIOUS_REFRESH_ROWS_SQL = """
SELECT * FROM readmissions WHERE refresh = (SELECT max(refresh) FROM readmissions WHERE refresh < '2025-11-26')
"""

WRITE_RUN_PARTITION_SQL = "SELECT *, refresh AS run_id FROM readmissions"

WRITE_CSV_EXTRACT_SQL = """
SELECT COLUMNS(*)::VARCHAR FROM readmissions WHERE measure_name = 'READM-30-PN-HRRP'
"""

PROFILE_CATEGORICAL_SQL = """
WITH t AS (SELECT COLUMNS(lambda c: c <> 'line_no') FROM facilities),
u AS (SELECT col AS column_name, val AS value FROM (UNPIVOT t ON COLUMNS(*) INTO NAME col VALUE val)),
c AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY 1, 2),
s AS (SELECT column_name, count(*) AS n_distinct, sum(n) AS total, sum(n * n) AS sq,
             min(length(value)) AS mn, max(length(value)) AS mx, sum(length(value) * n) / sum(n) AS mean_length
      FROM c GROUP BY 1)
SELECT c.column_name, (row_number() OVER (PARTITION BY c.column_name ORDER BY n DESC, value COLLATE "binary"))::INT AS rank,
       value, n, n_distinct, sq / (total / n_distinct) - total AS chi_square, mn::INT AS min_length,
       mx::INT AS max_length, mean_length
FROM c JOIN s USING (column_name)
QUALIFY rank <= 10
"""

_FACILITY_COLUMNS = ['facility_id', 'facility_name', 'address', 'city_town', 'state', 'zip_code', 'county_parish', 'telephone_number', 'hospital_type', 'hospital_ownership', 'emergency_services', 'ehr_interoperability', 'birthing_friendly', 'overall_rating', 'overall_rating_footnote', 'refresh', 'line_no']

_FACILITY_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS val FROM facilities" for c in _FACILITY_COLUMNS)

PROFILE_COLUMNS_SQL = f"""
WITH u AS ({_FACILITY_LONG}),
n AS (SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM facilities)) AS dup FROM facilities)
SELECT column_name, CASE WHEN column_name = 'line_no' THEN 'BIGINT' ELSE 'STRING' END AS data_type, n_rows,
       count(*) FILTER (WHERE val IS NULL) AS n_missing, count(*) FILTER (WHERE val IS NULL) / n_rows AS missing_share,
       count(DISTINCT val) AS n_distinct, count(DISTINCT val) / n_rows AS distinct_share,
       count(DISTINCT val) <= 1 AS is_constant, count(DISTINCT val) = n_rows AS is_unique, dup AS n_duplicate_rows
FROM u, n GROUP BY column_name, n_rows, dup
"""

DROP_HIGH_MISSING_SQL = f"""
WITH u AS ({_FACILITY_LONG})
SELECT column_name,
       count(*) FILTER (WHERE val IS NULL OR val IN {_MISSING}) / count(*) AS missing_share,
       count(*) FILTER (WHERE val IS NULL OR val IN {_MISSING}) / count(*) > 0.5 AS dropped
FROM u GROUP BY column_name
"""

MISSINGNESS_CORRELATIONS_SQL = " UNION ALL ".join(f"""
(WITH r AS (SELECT row_number() OVER () AS _row, COLUMNS(*)::VARCHAR FROM {s}),
m AS (SELECT _row, c FROM r UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE _row)))
      WHERE v IS NULL OR v IN ('', 'NA', 'N/A', 'null', 'NaN', 'None')),
t AS (SELECT count(*)::DOUBLE AS n FROM {s}),
k AS (SELECT c, count(*)::DOUBLE AS k FROM m GROUP BY c),
both_missing AS (SELECT x.c AS a, y.c AS b, count(*) AS ab FROM m x JOIN m y ON x._row = y._row AND x.c < y.c GROUP BY ALL)
SELECT '{s}' AS source, a.c AS column_a, b.c AS column_b, coalesce(ab, 0) AS n_both,
       (n * coalesce(ab, 0) - a.k * b.k) / sqrt(a.k * (n - a.k) * b.k * (n - b.k)) AS correlation
FROM k a JOIN k b ON a.c < b.c CROSS JOIN t LEFT JOIN both_missing p ON p.a = a.c AND p.b = b.c
WHERE a.k < n AND b.k < n)""" for s in ["readmissions", "survey_answers", "care_measures", "outcome_measures", "infection_measures", "facilities"])


def _set_aside(source: str, column: str, bounds: tuple[int, int] | None = None) -> str:
    missing = f"({column} IS NULL OR {column} IN {_MISSING})"
    bad = f"NOT {missing} AND coalesce({num(column)} NOT BETWEEN {bounds[0]} AND {bounds[1]}, TRUE)" if bounds else missing
    return (f"SELECT '{source}' AS source, line_no, '{column}' AS column_name, '{'bounds' if bounds else 'required'}' AS rule, "
            f"min({column}) AS value, count(*) AS n_rows FROM {source} WHERE {bad} GROUP BY line_no")


QUARANTINE_BAD_ROWS_SQL = " UNION ALL ".join([
    *[_set_aside(s, "facility_id") for s in ["readmissions", "survey_answers", "care_measures", "outcome_measures", "infection_measures", "facilities"]],
    *[_set_aside(s, "measure_id") for s in ["care_measures", "outcome_measures", "infection_measures"]],
    _set_aside("readmissions", "measure_name"), _set_aside("survey_answers", "hcahps_question"),
    _set_aside("readmissions", "excess_readmission_ratio", (0, 5)), _set_aside("survey_answers", "hcahps_linear_mean_value", (0, 100)),
])

COMPARE_RUNS_SQL = """
WITH r AS (
  SELECT recipe, run_id, model_name,
         CASE WHEN bool_or(isnan(y_pred)) THEN 'NaN'::DOUBLE ELSE sqrt(avg(CASE WHEN NOT isnan(y_pred) THEN (y_pred - y_true) ** 2 END)) END AS test_rmse
  FROM model_predictions WHERE split = 'test' AND y_pred IS NOT NULL GROUP BY ALL)
SELECT a.*, p.run_id AS previous_run, p.test_rmse AS previous_rmse,
       CASE WHEN isfinite(a.test_rmse) AND isfinite(p.test_rmse) AND p.test_rmse <> 0 THEN (a.test_rmse - p.test_rmse) / p.test_rmse END AS change,
       (SELECT min(b.test_rmse) FROM r b WHERE b.recipe = a.recipe AND b.model_name = a.model_name AND b.run_id <= a.run_id AND isfinite(b.test_rmse)) AS best_rmse
FROM r a LEFT JOIN r p ON p.recipe = a.recipe AND p.model_name = a.model_name
  AND p.run_id = (SELECT max(q.run_id) FROM r q WHERE q.recipe = a.recipe AND q.model_name = a.model_name AND q.run_id < a.run_id)
"""

SCORE_LATENCY_SQL = """
SELECT date_trunc('minute', received_at) AS window_start, model_name, count(*) AS n_requests, avg(d) AS mean_seconds,
       quantile_cont(d, 0.95) AS p95_seconds, max(d) AS max_seconds
FROM (SELECT *, date_diff('microsecond', sent_at, received_at) / 1e6 AS d FROM score_requests) GROUP BY ALL
"""

ORACLE_SQL: dict[str, str] = {
    "sentinel_to_null": SENTINEL_TO_NULL_SQL,
    "check_required": CHECK_REQUIRED_SQL,
    "check_bounds": CHECK_BOUNDS_SQL,
    "check_min_rows": CHECK_MIN_ROWS_SQL,
    "validate_raw_sources": VALIDATE_RAW_SOURCES_SQL,
    "profile_columns": PROFILE_COLUMNS_SQL,
    "profile_numeric": PROFILE_NUMERIC_SQL,
    "profile_categorical": PROFILE_CATEGORICAL_SQL,
    "profile_histogram": PROFILE_HISTOGRAM_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "drop_high_missing": DROP_HIGH_MISSING_SQL,
    "drop_pattern_columns": DROP_PATTERN_COLUMNS_SQL,
    "deduplicate": DEDUPLICATE_SQL,
    "normalize_facility_key": NORMALIZE_FACILITY_KEY_SQL,
    "spine_select": SPINE_SELECT_SQL,
    "pivot_measures": PIVOT_MEASURES_SQL,
    "spine_left_join": SPINE_LEFT_JOIN_SQL,
    "direct_join": DIRECT_JOIN_SQL,
    "concat_sources": CONCAT_SOURCES_SQL,
    "lagged_join": LAGGED_JOIN_SQL,
    "frequency_encode": FREQUENCY_ENCODE_SQL,
    "label_encode": LABEL_ENCODE_SQL,
    "drop_leakage": DROP_LEAKAGE_SQL,
    "nzv_filter": NZV_FILTER_SQL,
    "standard_scale": STANDARD_SCALE_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "error_metrics": ERROR_METRICS_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "run_champion": RUN_CHAMPION_SQL,
    "evaluate_register_models": EVALUATE_REGISTER_MODELS_SQL,
    "baseline_lift": BASELINE_LIFT_SQL,
    "inverse_boxcox": INVERSE_BOXCOX_SQL,
    "cluster_profile": CLUSTER_PROFILE_SQL,
    "stage_lineage": STAGE_LINEAGE_SQL,
    "previous_refresh_rows": PREVIOUS_REFRESH_ROWS_SQL,
    "write_run_partition": WRITE_RUN_PARTITION_SQL,
    "write_csv_extract": WRITE_CSV_EXTRACT_SQL,
    "missingness_correlations": MISSINGNESS_CORRELATIONS_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "compare_runs": COMPARE_RUNS_SQL,
    "score_latency": SCORE_LATENCY_SQL,
}
