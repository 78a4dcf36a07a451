"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each constant is a single statement over the tables registered as views under
their own names.  The tests run it in DuckDB on the same Parquet files and
compare the result with the Spark query as a multiset, so a change in either
the operators or these statements shows up as a difference.
"""

from __future__ import annotations


def _trim_ws(x: str) -> str:
    # White space trimmed before number text is read.
    return f"regexp_replace({x}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"


def _number(x: str) -> str:
    """Plain decimal number text (or an infinity) as DOUBLE, else NULL."""
    t = _trim_ws(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '(?i)-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '(?i)\\+?(inf|infinity)') THEN CAST('inf' AS DOUBLE) END)"
    )


def _trim_ctl(x: str) -> str:
    # Characters U+0000 to U+0020 trimmed from both ends of a raw field.
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_FIELDS = ("state", "district", "year", "crop", "area", "production", "rainfall", "temperature", "pesticide")
_SPLIT = "string_split(regexp_replace(value, ',+$', ''), ',')"
_HEADER = "(byte_offset = 0 AND contains(value, 'State'))"

SKIPPED_HEADER_LINES_SQL = f"""
SELECT file_path, byte_offset, value FROM district_lines WHERE NOT {_HEADER}
"""

SPLIT_RAW_RECORDS_SQL = f"""
WITH s AS (SELECT file_path, byte_offset, {_SPLIT} AS f FROM district_lines)
SELECT file_path, byte_offset, {", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(_FIELDS))}
FROM s WHERE len(f) = 9
"""

_TRIMMED = ", ".join(
    (f"{_trim_ctl(f'f[{i + 1}]')} AS {n}" if i < 4 else f"CASE WHEN {_trim_ctl(f'f[{i + 1}]')} = '' THEN '0' "
     f"ELSE {_trim_ctl(f'f[{i + 1}]')} END AS {n}")
    for i, n in enumerate(_FIELDS)
)

_NORMALIZED_CTE = f"""
s AS (SELECT {_SPLIT} AS f FROM district_lines WHERE NOT {_HEADER}),
n AS (SELECT {_TRIMMED} FROM s WHERE len(f) = 9)
"""

NORMALIZED_DISTRICT_LINES_SQL = f"""
WITH {_NORMALIZED_CTE}
SELECT concat_ws(',', {", ".join(_FIELDS)}) AS line FROM n
"""

LINE_REJECTS_PER_FILE_SQL = f"""
WITH o AS (
  SELECT file_path, {_HEADER} AS h, len({_SPLIT}) = 9 AS nine FROM district_lines)
SELECT file_path, count(*) AS lines,
       CAST(sum(CASE WHEN h THEN 1 ELSE 0 END) AS BIGINT) AS header_dropped,
       CAST(sum(CASE WHEN NOT h AND NOT nine THEN 1 ELSE 0 END) AS BIGINT) AS bad_field_count,
       CAST(sum(CASE WHEN NOT h AND nine THEN 1 ELSE 0 END) AS BIGINT) AS kept
FROM o GROUP BY file_path
"""

TYPED_DISTRICT_RECORDS_SQL = f"""
WITH {_NORMALIZED_CTE}
SELECT state, district, year, crop, {", ".join(f"{_number(m)} AS {m}" for m in _FIELDS[4:])} FROM n
"""

_FINITE = "CASE WHEN isfinite(v) THEN v END"
DISTRICT_MEASURE_PROFILE_SQL = f"""
WITH t AS ({TYPED_DISTRICT_RECORDS_SQL}),
u AS ({" UNION ALL ".join(f"SELECT '{m}' AS column_name, {m} AS v FROM t" for m in _FIELDS[4:])})
SELECT column_name, count(*) AS rows, count(*) - count(v) AS missing,
       avg({_FINITE}) AS mean, stddev_samp({_FINITE}) AS stddev, min({_FINITE}) AS min, max({_FINITE}) AS max
FROM u GROUP BY column_name
"""

COMPOSITE_KEY_COUNTS_SQL = f"""
WITH {_NORMALIZED_CTE},
k AS (SELECT concat_ws(',', state, district, year, crop) AS composite_key, count(*) AS lines FROM n GROUP BY 1)
SELECT composite_key, row_number() OVER (ORDER BY composite_key) AS key_rank, lines FROM k
"""

RAINFALL_TEXT_AS_NUMBER_SQL = f"""
SELECT country, year, average_rain_fall_mm_per_year AS raw_text,
       {_number("average_rain_fall_mm_per_year")} AS value
FROM rainfall_history
"""

CLEANED_RAINFALL_SQL = f"""
WITH p AS (
  SELECT nullif(country, '') AS country, CAST(year AS DOUBLE) AS year,
         {_number("average_rain_fall_mm_per_year")} AS rain FROM rainfall_history)
SELECT country, coalesce(year, (SELECT avg(year) FROM p)) AS year,
       coalesce(rain, (SELECT avg(rain) FROM p)) AS average_rain_fall_mm_per_year
FROM p
"""

CLEANED_TEMPERATURE_SQL = """
WITH p AS (
  SELECT CAST(year AS DOUBLE) AS year, nullif(country, '') AS country,
         CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp FROM temperature_history)
SELECT coalesce(year, (SELECT avg(year) FROM p)) AS year, country,
       coalesce(avg_temp, (SELECT avg(avg_temp) FROM p)) AS avg_temp
FROM p
"""


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


_YIELD_NUMERIC = ("row_no", "year", "yield_hg_per_ha", "average_rain_fall_mm_per_year", "pesticides_tonnes", "avg_temp")

CLEANED_YIELD_HISTORY_SQL = f"""
WITH p AS (
  SELECT {_nan_null("row_no")} AS row_no, nullif(country, '') AS country, nullif(crop, '') AS crop,
         {_nan_null("year")} AS year, {_nan_null("yield_hg_per_ha")} AS yield_hg_per_ha,
         {_number("average_rain_fall_mm_per_year")} AS average_rain_fall_mm_per_year,
         {_nan_null("pesticides_tonnes")} AS pesticides_tonnes, {_nan_null("avg_temp")} AS avg_temp
  FROM yield_history)
SELECT row_no, country, crop, {", ".join(f"coalesce({c}, (SELECT avg({c}) FROM p)) AS {c}" for c in _YIELD_NUMERIC[1:3])},
       {", ".join(f"coalesce({c}, (SELECT avg({c}) FROM p)) AS {c}" for c in _YIELD_NUMERIC[3:])}
FROM p
"""

TRUNCATED_PESTICIDE_VALUES_SQL = """
SELECT Domain, country, Element, Item, year, Unit, CAST(trunc(Value) AS BIGINT) AS Value FROM pesticide_use
"""

DISTINCT_UNIT_COUNT_SQL = """
SELECT count(DISTINCT Unit) AS units FROM pesticide_use
"""

DOMAINS_BY_FIRST_APPEARANCE_SQL = """
WITH r AS (SELECT Domain, row_number() OVER () - 1 AS rn FROM pesticide_use),
f AS (SELECT Domain AS domain, min(rn) AS first_row FROM r GROUP BY Domain)
SELECT domain, first_row, CAST(row_number() OVER (ORDER BY first_row) - 1 AS INTEGER) AS position FROM f
"""

_YIELD_COLUMNS = (
    ("row_no", "bigint", False), ("country", "string", False), ("crop", "string", False), ("year", "int", False),
    ("yield_hg_per_ha", "double", True), ("average_rain_fall_mm_per_year", "string", False),
    ("pesticides_tonnes", "double", True), ("avg_temp", "double", True),
)

YIELD_COLUMN_PRESENCE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{f' AND NOT isnan({c})' if fl else ''}) AS present, "
    f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if fl else ''}) AS missing FROM yield_history"
    for i, (c, t, fl) in enumerate(_YIELD_COLUMNS)
)

YIELD_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, max(v) AS max FROM (SELECT {_nan_null(c)} AS v FROM yield_history)"
    for c in ("row_no", "year", "yield_hg_per_ha", "pesticides_tonnes", "avg_temp")
)

FIRST_FIVE_YIELD_ROWS_SQL = """
SELECT * FROM yield_history ORDER BY row_no LIMIT 5
"""

LAST_FIVE_YIELD_ROWS_SQL = """
SELECT * FROM yield_history ORDER BY row_no DESC LIMIT 5
"""

# --- crop records ---------------------------------------------------------------------------

_REQUIRED = ("Production", "Area", "Temperature", "Country", "Crop", "Yield")
_PREPARED_WHERE = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c not in ("Country", "Crop") else "") for c in _REQUIRED
)
_PREPARED = f"SELECT _id, {', '.join(_REQUIRED)} FROM crop_records WHERE {_PREPARED_WHERE}"


def _md5_bucket(salt: str, buckets: int) -> str:
    return f"(CAST(('0x' || substr(md5('{salt}' || _id), 1, 8)) AS BIGINT) % {buckets})"


_SPLIT_EXPR = f"CASE WHEN {_md5_bucket('42:', 100)} < 80 THEN 'train' ELSE 'test' END"
_SPLIT_CTE = f"p AS ({_PREPARED}), sp AS (SELECT *, {_SPLIT_EXPR} AS split FROM p), tr AS (SELECT * FROM sp WHERE split = 'train')"

PREPARED_TRAINING_ROWS_SQL = _PREPARED

REQUIRED_COLUMNS_SQL = f"SELECT {', '.join(_REQUIRED)} FROM crop_records"

KEYED_SPLIT_SQL = f"WITH {_SPLIT_CTE} SELECT _id, split FROM sp"

FOLD_ASSIGNMENT_SQL = f"WITH {_SPLIT_CTE} SELECT _id, CAST({_md5_bucket('fold42:', 3)} AS INTEGER) AS fold FROM tr"

SPLIT_SIZES_SQL = f"""
WITH {_SPLIT_CTE}
SELECT 'loaded' AS stage, (SELECT count(*) FROM crop_records) AS rows
UNION ALL SELECT 'prepared', (SELECT count(*) FROM p)
UNION ALL SELECT 'train', (SELECT count(*) FROM sp WHERE split = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM sp WHERE split = 'test')
"""

_CROP_COLUMNS = (
    ("_id", "string"), ("Country", "string"), ("District", "string"), ("Year", "int"), ("Crop", "string"),
    ("Area", "double"), ("Production", "double"), ("Rainfall", "double"), ("Temperature", "double"),
    ("Pesticide", "double"), ("Yield", "double"),
)

MISSING_WITH_NAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "")
    + ") AS missing FROM crop_records"
    for c, t in _CROP_COLUMNS
)

DISTINCT_CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(*) - count({c}) AS nulls "
    f"FROM crop_records"
    for c in ("Country", "District", "Crop")
)

CROP_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (
        f"count({c}) AS non_null, avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
        f"min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max"
        if t != "string"
        else "CAST(NULL AS BIGINT) AS non_null, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, "
        "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max"
    )
    + " FROM crop_records"
    for c, t in _CROP_COLUMNS
)

_NUMERIC_CROP = [c for c, t in _CROP_COLUMNS if t in ("int", "double")]
CROP_MEAN_IMPUTED_SQL = f"""
WITH m AS (SELECT {", ".join(f"avg({_nan_null(c)}) AS m_{c}" for c in _NUMERIC_CROP)} FROM crop_records)
SELECT {", ".join(
    c if t == "string" else f"coalesce({_nan_null(c)}, m_{c}, CAST({c} AS DOUBLE)) AS {c}" for c, t in _CROP_COLUMNS
)}
FROM crop_records, m
"""

COMPLETE_CROP_RECORDS_SQL = "SELECT * FROM crop_records WHERE " + " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if t == "double" else "") for c, t in _CROP_COLUMNS
)


def _exact_quantile_cte(name: str, source: str, column: str, lo_p: str, hi_p: str) -> str:
    """CTE ``name`` holding ``n``, ``lo`` and ``hi``: values of rank ceil(p * n) (at least 1)."""
    return f"""
{name}_r AS (SELECT {column} AS v, row_number() OVER (ORDER BY {column}) AS rn, count(*) OVER () AS n FROM {source}),
{name} AS (SELECT (SELECT count(*) FROM {source}) AS n,
    max(CASE WHEN rn = greatest(1, ceil(CAST({lo_p} AS DECIMAL(10, 4)) * n)) THEN v END) AS lo,
    max(CASE WHEN rn = greatest(1, ceil(CAST({hi_p} AS DECIMAL(10, 4)) * n)) THEN v END) AS hi FROM {name}_r)"""


_CASCADE_CTE = f"""
p AS ({_PREPARED}),
{_exact_quantile_cte("qy", "p", "Yield", "0.25", "0.75")},
s1 AS (SELECT p.* FROM p, qy WHERE Yield >= qy.lo - 1.5 * (qy.hi - qy.lo) AND Yield <= qy.hi + 1.5 * (qy.hi - qy.lo) AND Yield > 0),
{_exact_quantile_cte("qp", "s1", "Production", "0.05", "0.95")},
s2 AS (SELECT s1.* FROM s1, qp WHERE Production >= qp.lo AND Production <= qp.hi AND Production > 0),
{_exact_quantile_cte("qa", "s2", "Area", "0.05", "0.95")},
s3 AS (SELECT s2.* FROM s2, qa WHERE Area >= qa.lo AND Area <= qa.hi AND Area > 0),
{_exact_quantile_cte("qt", "s3", "Temperature", "0.05", "0.95")},
s4 AS (SELECT s3.* FROM s3, qt WHERE Temperature >= qt.lo AND Temperature <= qt.hi AND Temperature > 0)
"""

EXACT_OUTLIER_CASCADE_SQL = f"WITH {_CASCADE_CTE} SELECT * FROM s4"

EXACT_CASCADE_BOUNDS_SQL = f"""
WITH {_CASCADE_CTE}
SELECT 1 AS step, 'Yield' AS column_name, qy.lo - 1.5 * (qy.hi - qy.lo) AS lower, qy.hi + 1.5 * (qy.hi - qy.lo) AS upper,
       qy.n AS rows_in, (SELECT count(*) FROM s1) AS rows_out FROM qy
UNION ALL SELECT 2, 'Production', lo, hi, n, (SELECT count(*) FROM s2) FROM qp
UNION ALL SELECT 3, 'Area', lo, hi, n, (SELECT count(*) FROM s3) FROM qa
UNION ALL SELECT 4, 'Temperature', lo, hi, n, (SELECT count(*) FROM s4) FROM qt
"""

OUTLIER_REMOVAL_COUNTS_SQL = f"""
WITH {_CASCADE_CTE}
SELECT (SELECT count(*) FROM crop_records) AS loaded, (SELECT count(*) FROM p) AS prepared,
       (SELECT count(*) FROM crop_records) - (SELECT count(*) FROM p) AS null_removed,
       (SELECT count(*) FROM s1) AS after_yield, (SELECT count(*) FROM s2) AS after_production,
       (SELECT count(*) FROM s3) AS after_area, (SELECT count(*) FROM s4) AS after_temperature,
       (SELECT count(*) FROM p) - (SELECT count(*) FROM s4) AS outliers_removed,
       CASE WHEN (SELECT count(*) FROM p) > 0
            THEN 100.0 * ((SELECT count(*) FROM p) - (SELECT count(*) FROM s4)) / (SELECT count(*) FROM p) END
            AS outlier_percent
"""

YIELD_QUARTILE_FENCES_SQL = f"""
WITH p AS ({_PREPARED}), {_exact_quantile_cte("qy", "p", "Yield", "0.25", "0.75")}
SELECT lo AS q1, hi AS q3, hi - lo AS iqr, lo - 1.5 * (hi - lo) AS lower_fence, hi + 1.5 * (hi - lo) AS upper_fence,
       (SELECT avg(Yield) FROM p) AS mean, (SELECT stddev_samp(Yield) FROM p) AS stddev
FROM qy
"""

IQR_YIELD_FILTER_SQL = f"""
WITH p AS ({_PREPARED}), {_exact_quantile_cte("qy", "p", "Yield", "0.25", "0.75")}
SELECT p.* FROM p, qy
WHERE Yield >= qy.lo - 1.5 * (qy.hi - qy.lo) AND Yield <= qy.hi + 1.5 * (qy.hi - qy.lo) AND Yield > 0
"""

PERCENTILE_BAND_FILTER_SQL = f"""
WITH p AS ({_PREPARED}),
{_exact_quantile_cte("qp", "p", "Production", "0.05", "0.95")},
s2 AS (SELECT p.* FROM p, qp WHERE Production >= qp.lo AND Production <= qp.hi AND Production > 0),
{_exact_quantile_cte("qa", "s2", "Area", "0.05", "0.95")},
s3 AS (SELECT s2.* FROM s2, qa WHERE Area >= qa.lo AND Area <= qa.hi AND Area > 0),
{_exact_quantile_cte("qt", "s3", "Temperature", "0.05", "0.95")}
SELECT s3.* FROM s3, qt WHERE Temperature >= qt.lo AND Temperature <= qt.hi AND Temperature > 0
"""

_LABELS_CTE = f"""
{_SPLIT_CTE},
f AS (SELECT 'Country' AS column_name, Country AS label, count(*) AS frequency FROM tr GROUP BY Country
      UNION ALL SELECT 'Crop', Crop, count(*) FROM tr GROUP BY Crop),
li AS (SELECT column_name, label,
              CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, label) - 1 AS INTEGER) AS label_index,
              frequency FROM f),
k AS (SELECT count(*) FILTER (WHERE column_name = 'Country') AS kc, count(*) FILTER (WHERE column_name = 'Crop') AS kr FROM li),
enc AS (SELECT sp._id, sp.split, sp.Production, sp.Area, sp.Temperature, sp.Yield,
               c.label_index AS country_slot, r.label_index AS crop_slot, k.kc, k.kr
        FROM sp CROSS JOIN k
        LEFT JOIN li c ON c.column_name = 'Country' AND c.label = sp.Country
        LEFT JOIN li r ON r.column_name = 'Crop' AND r.label = sp.Crop)
"""

CATEGORY_INDEX_SQL = f"WITH {_LABELS_CTE} SELECT column_name, label, label_index, frequency FROM li"

ONE_HOT_SLOTS_SQL = f"""
WITH {_LABELS_CTE}
SELECT _id, country_slot, crop_slot, CAST(kc AS INTEGER) AS country_width, CAST(kr AS INTEGER) AS crop_width FROM enc
"""

FEATURE_SLOT_LAYOUT_SQL = f"""
WITH {_LABELS_CTE}
SELECT 0 AS slot, 'Production' AS source_column, CAST(NULL AS VARCHAR) AS label
UNION ALL SELECT 1, 'Area', NULL UNION ALL SELECT 2, 'Temperature', NULL
UNION ALL SELECT CAST(3 + label_index AS INTEGER), column_name, label FROM li WHERE column_name = 'Country'
UNION ALL SELECT CAST(3 + (SELECT kc FROM k) + label_index AS INTEGER), column_name, label FROM li WHERE column_name = 'Crop'
"""

_ASSEMBLED = """
list_concat([Production, Area, Temperature],
            list_transform(range(kc), lambda i: CASE WHEN i = country_slot THEN 1.0 ELSE 0.0 END),
            list_transform(range(kr), lambda i: CASE WHEN i = crop_slot THEN 1.0 ELSE 0.0 END))
"""

ASSEMBLED_FEATURES_SQL = f"WITH {_LABELS_CTE} SELECT _id, split, {_ASSEMBLED} AS features FROM enc"

STANDARDIZED_FEATURES_SQL = f"""
WITH {_LABELS_CTE},
a AS (SELECT _id, split, {_ASSEMBLED} AS features FROM enc),
u AS (SELECT _id, split, unnest(features) AS x, generate_subscripts(features, 1) AS slot FROM a),
st AS (SELECT slot, avg(x) AS m, stddev_samp(x) AS s FROM u WHERE split = 'train' GROUP BY slot),
z AS (SELECT u._id, u.split, u.slot, CASE WHEN st.s = 0 OR st.s IS NULL THEN 0.0 ELSE (u.x - st.m) / st.s END AS v
      FROM u JOIN st USING (slot))
SELECT _id, split, list(v ORDER BY slot) AS features FROM z GROUP BY _id, split
"""

MEAN_PREDICTOR_RMSE_SQL = f"""
WITH {_SPLIT_CTE}, m AS (SELECT avg(Yield) AS m FROM tr), s AS (SELECT 'train' AS split UNION ALL SELECT 'test')
SELECT s.split, count(sp._id) AS rows, (SELECT m FROM m) AS prediction,
       sqrt(avg((sp.Yield - (SELECT m FROM m)) * (sp.Yield - (SELECT m FROM m)))) AS rmse
FROM s LEFT JOIN sp ON sp.split = s.split GROUP BY s.split
"""

_SETTINGS = ((0.01, 0.0), (0.01, 0.5), (0.1, 0.0), (0.1, 0.5))
SINGLE_FEATURE_LINEAR_SQL = f"""
WITH {_SPLIT_CTE},
st AS (SELECT covar_pop(Production, Yield) AS c, stddev_pop(Production) AS sx, stddev_pop(Yield) AS sy,
              avg(Production) AS mx, avg(Yield) AS my FROM tr),
g AS ({" UNION ALL ".join(f"SELECT {r} AS reg_param, {a} AS elastic_net_param" for r, a in _SETTINGS)}),
f AS (SELECT CAST(reg_param AS DOUBLE) AS reg_param, CAST(elastic_net_param AS DOUBLE) AS elastic_net_param,
             CASE WHEN sx > 0 AND sy > 0
                  THEN sign(c) * greatest(abs(c) / sx - reg_param * elastic_net_param, 0)
                       / (sx * (1 + reg_param * (1 - elastic_net_param) / sy))
                  WHEN sx > 0 THEN 0.0 END AS coefficient, mx, my FROM g, st)
SELECT reg_param, elastic_net_param, coefficient, my - coefficient * mx AS intercept FROM f
"""

CROP_COLUMN_PRESENCE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{f' AND NOT isnan({c})' if t == 'double' else ''}) AS present, "
    f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if t == 'double' else ''}) AS missing FROM crop_records"
    for i, (c, t) in enumerate(_CROP_COLUMNS)
)


def _place(country: str) -> str:
    return f"lower({_trim_ws(country)})"


MERGED_COUNTRY_HISTORY_SQL = f"""
WITH yields AS ({CLEANED_YIELD_HISTORY_SQL}), rain AS ({CLEANED_RAINFALL_SQL}), temps AS ({CLEANED_TEMPERATURE_SQL}),
  pests AS ({TRUNCATED_PESTICIDE_VALUES_SQL}),
  r AS (SELECT {_place("country")} AS place, year, avg(average_rain_fall_mm_per_year) AS v FROM rain GROUP BY ALL),
  t AS (SELECT {_place("country")} AS place, year, avg(avg_temp) AS v FROM temps GROUP BY ALL),
  p AS (SELECT {_place("country")} AS place, year, avg(CASE WHEN Unit ILIKE 'kg%' THEN Value / 1000 ELSE Value END) AS v
        FROM pests WHERE Item = 'Pesticides (total)' AND Unit IS NOT NULL GROUP BY ALL)
SELECT CAST(y.row_no AS BIGINT) AS row_no, y.country AS "Country", y.crop AS "Crop", y.year AS "Year",
       y.yield_hg_per_ha AS "Yield", r.v AS "Rainfall", t.v AS "Temperature", p.v AS "Pesticide"
FROM yields y
LEFT JOIN r ON r.place = {_place("y.country")} AND r.year = y.year
LEFT JOIN t ON t.place = {_place("y.country")} AND t.year = y.year
LEFT JOIN p ON p.place = {_place("y.country")} AND p.year = y.year
"""

_CROP_NUMBERS = ("Year", "Area", "Production", "Rainfall", "Temperature", "Pesticide", "Yield")


def _pair(a: str, b: str) -> str:
    both = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE))"
    constant = f"min({a}) {both} = max({a}) {both} OR min({b}) {both} = max({b}) {both}"
    return (
        f"SELECT '{a}' AS first_column, '{b}' AS second_column, count(*) {both} AS pairs, "
        f"CASE WHEN NOT ({constant}) THEN corr({a}, {b}) {both} END AS correlation FROM crop_records"
    )


NUMERIC_CORRELATIONS_SQL = " UNION ALL ".join(
    _pair(a, b) for i, a in enumerate(_CROP_NUMBERS) for b in _CROP_NUMBERS[i + 1 :]
)

DISTINCT_CROP_RECORDS_SQL = """
SELECT * EXCLUDE (copy) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY "Country", "District", "Year", "Crop", "Area" + 0, "Production" + 0, "Rainfall" + 0, "Temperature" + 0,
                 "Pesticide" + 0, "Yield" + 0
    ORDER BY _id) AS copy
  FROM crop_records)
WHERE copy = 1
"""

STATE_CROP_YIELDS_SQL = f"""
WITH typed AS ({TYPED_DISTRICT_RECORDS_SQL})
SELECT state, crop, year, count(*) AS lines, sum(area) AS area, sum(production) AS production,
       sum(production) * 10000 / sum(area) AS yield_hg_per_ha
FROM typed WHERE area > 0 AND production > 0 AND isfinite(area) AND isfinite(production)
GROUP BY state, crop, year
"""


def _spelling(column: str) -> str:
    return f"""(SELECT label, first(label) OVER (PARTITION BY lower({_trim_ws("label")}) ORDER BY n DESC, label) AS spelling
  FROM (SELECT "{column}" AS label, count(*) AS n FROM crop_records WHERE "{column}" IS NOT NULL GROUP BY 1))"""


UNIFIED_LABELS_SQL = f"""
SELECT r.* REPLACE (a.spelling AS "Country", b.spelling AS "Crop")
FROM crop_records r LEFT JOIN {_spelling("Country")} a ON r."Country" = a.label LEFT JOIN {_spelling("Crop")} b ON r."Crop" = b.label
"""

YIELD_TRENDS_SQL = """
WITH y AS (
  SELECT country, crop, year, median(yield_hg_per_ha) AS v FROM yield_history
  WHERE country IS NOT NULL AND crop IS NOT NULL AND year IS NOT NULL AND yield_hg_per_ha IS NOT NULL AND NOT isnan(yield_hg_per_ha)
  GROUP BY ALL),
slopes AS (
  SELECT a.country, a.crop, median((b.v - a.v) / (b.year - a.year)) AS yearly_change
  FROM y a JOIN y b ON a.country = b.country AND a.crop = b.crop AND a.year < b.year GROUP BY ALL)
SELECT country, crop, count(*) AS years, median(v) AS typical_yield, any_value(yearly_change) AS yearly_change
FROM y LEFT JOIN slopes USING (country, crop) GROUP BY country, crop
"""

CURRENT_DISTRICT_FIGURES_SQL = f"""
WITH s AS (SELECT file_path, file_modified, byte_offset, {_SPLIT} AS f FROM district_lines WHERE NOT {_HEADER}),
n AS (SELECT file_path, file_modified, byte_offset, {_TRIMMED} FROM s WHERE len(f) = 9),
r AS (SELECT *, row_number() OVER (PARTITION BY state, district, year, crop
                                   ORDER BY file_modified DESC, file_path DESC, byte_offset DESC) AS age FROM n)
SELECT state, district, year, crop, {", ".join(f"{_number(m)} AS {m}" for m in _FIELDS[4:])}, file_path, file_modified
FROM r WHERE age = 1
"""
