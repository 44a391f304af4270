"""Expected-result SQL (DuckDB dialect) stating what each query returns.

These statements run over the raw tables registered as views under their
own names and are used by the tests to check the Spark jobs. They are plain,
single-node formulations: window functions and built-in medians instead of the
distributed plans of the jobs. Money sums use DECIMAL(28,4), like the jobs.
"""

from __future__ import annotations

from gigstar.functions.text import WHITESPACE

# The white space set as a DuckDB expression: chr() of each code point.
WS = "(" + "||".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _dsum(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(28,4))) AS DOUBLE)"


def _davg(c: str) -> str:
    return f"({_dsum(c)} / NULLIF(COUNT({c}), 0))"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


WORK_DAY = (
    "CASE WHEN length(work_date) = 10 AND regexp_full_match(work_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(work_date, '%Y-%m-%d') AS DATE) END"
)
DATE_ID = f"CAST(strftime({WORK_DAY}, '%Y%m%d') AS INTEGER)"

RAW_CTE = f"""raw AS (
  SELECT job_id, worker_id, work_date, platform, client_region, project_type, job_category, payment_method,
    {_nan('earnings_usd')}, job_completed, job_duration_days, {_nan('hourly_rate')},
    {_nan('job_success_rate')}, {_nan('client_rating')}, {_nan('rehire_rate')}, {_nan('marketing_spend')},
    load_seq, CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at
  FROM job_transactions)"""

KEPT_CTE = """kept AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_seq) = 1)"""

MEASURES = ["earnings_usd", "hourly_rate", "client_rating", "job_success_rate", "rehire_rate"]

MED_CTE = "med AS (SELECT " + ", ".join(f"median({c}) AS m_{c}" for c in MEASURES) + " FROM kept)"

FILLED_CTE = f"""filled AS (
  SELECT k.job_id, k.worker_id, k.work_date,
    trim(k.platform, {WS}) AS platform, trim(k.client_region, {WS}) AS client_region,
    trim(k.project_type, {WS}) AS project_type, trim(k.job_category, {WS}) AS job_category,
    trim(k.payment_method, {WS}) AS payment_method,
    {", ".join(f"coalesce(k.{c}, m.m_{c}) AS {c}" for c in MEASURES)},
    k.job_completed, k.job_duration_days, k.marketing_spend, k.load_seq, k.ingested_at
  FROM kept k CROSS JOIN med m)"""

DIM_CTES = """plat AS (
  SELECT lower(platform_name) AS lbl,
    CASE WHEN count(DISTINCT platform_id) = 1 THEN min(platform_id) END AS platform_id
  FROM platforms GROUP BY 1),
reg AS (
  SELECT lower(region) AS lbl,
    CASE WHEN count(DISTINCT region_id) = 1 THEN min(region_id) END AS region_id
  FROM market_regions GROUP BY 1),
proj AS (
  SELECT lower(project_type) AS t, lower(job_category) AS c,
    CASE WHEN count(DISTINCT project_id) = 1 THEN min(project_id) END AS project_id
  FROM projects GROUP BY 1, 2)"""

KEYED_CTE = f"""keyed AS (
  SELECT f.*, p.platform_id, r.region_id, j.project_id, {DATE_ID} AS date_id
  FROM filled f
  LEFT JOIN plat p ON lower(f.platform) = p.lbl
  LEFT JOIN reg r ON lower(f.client_region) = r.lbl
  LEFT JOIN proj j ON lower(f.project_type) = j.t AND lower(f.job_category) = j.c)"""

FACT_CTE = """fact AS (
  SELECT job_id, worker_id, CAST(platform_id AS INTEGER) AS platform_id,
    CAST(region_id AS INTEGER) AS region_id, CAST(project_id AS INTEGER) AS project_id,
    CAST(date_id AS INTEGER) AS date_id, earnings_usd, job_completed, job_duration_days, hourly_rate,
    job_success_rate, client_rating, rehire_rate, marketing_spend,
    CAST(CASE WHEN earnings_usd IS NULL OR earnings_usd = 0 OR job_completed = 0 THEN 1 ELSE 0 END AS INTEGER)
      AS is_gap_day
  FROM keyed WHERE worker_id IS NOT NULL AND date_id IS NOT NULL)"""

W_CTE = "w AS (SELECT DISTINCT worker_id, experience_level, primary_skill FROM workers)"

STAR_PREFIX = "WITH " + ",\n".join([RAW_CTE, KEPT_CTE, MED_CTE, FILLED_CTE, DIM_CTES, KEYED_CTE, FACT_CTE, W_CTE])
KEPT_PREFIX = "WITH " + ",\n".join([RAW_CTE, KEPT_CTE])


def _star(body: str) -> str:
    return STAR_PREFIX + "\n" + body


BUILD_FACT = _star("SELECT * FROM fact")

DEDUP_KEEP_FIRST = KEPT_PREFIX + "\nSELECT * FROM kept"

IMPUTE_MEDIAN = "WITH " + ",\n".join([RAW_CTE, KEPT_CTE, MED_CTE]) + f"""
SELECT k.job_id, {", ".join(f"coalesce(k.{c}, m.m_{c}) AS {c}" for c in MEASURES)},
  k.job_completed, k.job_duration_days, k.marketing_spend
FROM kept k CROSS JOIN med m"""

TRIM_TEXT = f"""SELECT job_id, load_seq, trim(platform, {WS}) AS platform, trim(client_region, {WS}) AS client_region,
  trim(project_type, {WS}) AS project_type, trim(job_category, {WS}) AS job_category,
  trim(payment_method, {WS}) AS payment_method
FROM job_transactions"""

STANDARDIZE_ALIASES = """WITH pa AS (
  SELECT DISTINCT alias, canonical FROM (
    SELECT lower(platform_name) AS alias, platform_name AS canonical FROM platforms
    UNION ALL SELECT upper(platform_name), platform_name FROM platforms) WHERE alias <> canonical),
ra AS (
  SELECT DISTINCT alias, canonical FROM (
    SELECT lower(region) AS alias, region AS canonical FROM market_regions
    UNION ALL SELECT upper(region), region FROM market_regions) WHERE alias <> canonical)
SELECT j.job_id, j.load_seq, coalesce(pa.canonical, j.platform) AS platform,
  coalesce(ra.canonical, j.client_region) AS client_region
FROM job_transactions j
LEFT JOIN pa ON j.platform = pa.alias
LEFT JOIN ra ON j.client_region = ra.alias"""

DERIVE_DATE_KEY = f"SELECT job_id, load_seq, work_date, CAST({DATE_ID} AS INTEGER) AS date_id FROM job_transactions"

CONFORM_DIMENSION = "SELECT DISTINCT worker_id, experience_level, primary_skill FROM workers"

READ_JOB_TRANSACTIONS = "WITH " + RAW_CTE + "\nSELECT * FROM raw"

READ_WORKERS = "SELECT worker_id, experience_level, primary_skill FROM workers"

QUARANTINE_INVALID_JOBS = KEPT_PREFIX + f"""
SELECT *, CASE WHEN worker_id IS NULL THEN 'null_worker_id' ELSE 'invalid_work_date' END AS reason
FROM kept WHERE worker_id IS NULL OR ({DATE_ID}) IS NULL"""

_KT = "WITH " + ",\n".join([RAW_CTE, KEPT_CTE, DIM_CTES]) + f""",
kt AS (SELECT job_id, worker_id, trim(platform, {WS}) AS platform, trim(client_region, {WS}) AS client_region,
  trim(project_type, {WS}) AS project_type, trim(job_category, {WS}) AS job_category FROM kept)
"""

LOOKUP_PLATFORM = _KT + "SELECT kt.job_id, kt.platform, p.platform_id FROM kt LEFT JOIN plat p ON lower(kt.platform) = p.lbl"

LOOKUP_REGION = _KT + (
    "SELECT kt.job_id, kt.client_region, r.region_id FROM kt LEFT JOIN reg r ON lower(kt.client_region) = r.lbl"
)

LOOKUP_PROJECT = _KT + """SELECT kt.job_id, kt.project_type, kt.job_category, j.project_id FROM kt
LEFT JOIN proj j ON lower(kt.project_type) = j.t AND lower(kt.job_category) = j.c"""

NORMALIZE_KEYS = _KT + """SELECT kt.job_id, kt.worker_id, CAST(p.platform_id AS INTEGER) AS platform_id,
  CAST(r.region_id AS INTEGER) AS region_id, CAST(j.project_id AS INTEGER) AS project_id
FROM kt LEFT JOIN plat p ON lower(kt.platform) = p.lbl
LEFT JOIN reg r ON lower(kt.client_region) = r.lbl
LEFT JOIN proj j ON lower(kt.project_type) = j.t AND lower(kt.job_category) = j.c"""

FLAG_GAP_DAY = _star("""SELECT job_id,
  CAST(CASE WHEN earnings_usd IS NULL OR earnings_usd = 0 OR job_completed = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_gap_day
FROM filled""")

_M = MEASURES

CLEANING_SUMMARY = _star(f"""SELECT
  (SELECT count(*) FROM raw) AS rows_before,
  (SELECT count(*) FROM kept) AS rows_after,
  (SELECT count(*) FROM raw) - (SELECT count(*) FROM kept) AS rows_removed,
  (SELECT {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _M)} FROM raw) AS missing_in_raw,
  (SELECT {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _M)} FROM kept) AS values_filled,
  (SELECT {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _M)} FROM filled) AS still_missing""")

PLATFORM_SUMMARY = _star(f"""SELECT p.platform_name, count(*) AS total_jobs, {_dsum('f.earnings_usd')} AS total_earnings,
  {_davg('f.earnings_usd')} AS avg_earnings, {_davg('f.hourly_rate')} AS avg_hourly_rate,
  {_davg('f.client_rating')} AS avg_client_rating, {_davg('f.job_success_rate')} AS avg_success_rate,
  CAST(SUM(f.job_completed) AS BIGINT) AS total_completed_jobs
FROM fact f JOIN platforms p ON f.platform_id = p.platform_id
GROUP BY p.platform_id, p.platform_name""")

_WP_BODY = f"""SELECT w.worker_id, w.experience_level, w.primary_skill, count(*) AS total_jobs,
  {_dsum('f.earnings_usd')} AS total_earnings, {_davg('f.earnings_usd')} AS avg_earnings_per_job,
  {_davg('f.hourly_rate')} AS avg_hourly_rate, {_davg('f.client_rating')} AS avg_client_rating,
  {_davg('f.job_success_rate')} AS avg_success_rate, CAST(SUM(f.job_completed) AS BIGINT) AS total_completed,
  CAST(SUM(f.is_gap_day) AS BIGINT) AS gap_days_count
FROM fact f JOIN w ON f.worker_id = w.worker_id
GROUP BY w.worker_id, w.experience_level, w.primary_skill"""

WORKER_PERFORMANCE = _star(_WP_BODY)

REGIONAL_ANALYSIS = _star(f"""SELECT r.region, r.cost_of_living_index, count(*) AS total_jobs,
  {_dsum('f.earnings_usd')} AS total_earnings, {_davg('f.earnings_usd')} AS avg_earnings,
  {_davg('f.hourly_rate')} AS avg_hourly_rate, {_davg('f.client_rating')} AS avg_client_rating,
  CASE WHEN r.cost_of_living_index <> 0 THEN {_davg('f.earnings_usd')} / r.cost_of_living_index END
    AS earnings_vs_col_ratio
FROM fact f JOIN market_regions r ON f.region_id = r.region_id
GROUP BY r.region_id, r.region, r.cost_of_living_index""")

MONTHLY_TRENDS = _star(f"""SELECT d.year, d.month_number, d.month_name, count(*) AS total_jobs,
  {_dsum('f.earnings_usd')} AS total_earnings, {_davg('f.earnings_usd')} AS avg_earnings,
  CAST(SUM(f.job_completed) AS BIGINT) AS total_completed, count(DISTINCT f.worker_id) AS active_workers
FROM fact f JOIN calendar_days d ON f.date_id = d.date_id
GROUP BY d.year, d.month_number, d.month_name ORDER BY d.year, d.month_number""")

JOB_EARNINGS_DETAILED = _star("""SELECT f.job_id, f.date_id, d.full_date, d.year, d.quarter, d.month_name, d.day_of_week,
  d.is_weekend, w.worker_id, w.experience_level, w.primary_skill, p.platform_id, p.platform_name,
  p.category AS platform_category, p.payment_cycle, r.region_id, r.region, r.cost_of_living_index,
  j.project_id, j.project_type, j.job_category, f.earnings_usd, f.job_completed, f.job_duration_days,
  f.hourly_rate, f.job_success_rate, f.client_rating, f.rehire_rate, f.marketing_spend, f.is_gap_day
FROM fact f
LEFT JOIN calendar_days d ON f.date_id = d.date_id
LEFT JOIN w ON f.worker_id = w.worker_id
LEFT JOIN platforms p ON f.platform_id = p.platform_id
LEFT JOIN market_regions r ON f.region_id = r.region_id
LEFT JOIN projects j ON f.project_id = j.project_id""")

PLATFORM_COMPARISON = _star(f"""SELECT p.platform_name, count(*) AS job_count, {_davg('f.earnings_usd')} AS avg_earnings,
  {_davg('f.client_rating')} AS avg_rating
FROM fact f JOIN platforms p ON f.platform_id = p.platform_id
GROUP BY p.platform_name ORDER BY avg_earnings DESC NULLS LAST, p.platform_name""")

AVG_EARNINGS_BY_PLATFORM = _star(f"""SELECT p.platform_name, {_davg('f.earnings_usd')} AS avg_earnings
FROM fact f JOIN platforms p ON f.platform_id = p.platform_id
GROUP BY p.platform_name ORDER BY avg_earnings DESC NULLS LAST, p.platform_name""")

PLATFORM_YEARLY_EARNINGS = _star(f"""SELECT p.platform_name, d.year, {_dsum('f.earnings_usd')} AS total_earnings
FROM fact f JOIN platforms p ON f.platform_id = p.platform_id JOIN calendar_days d ON f.date_id = d.date_id
GROUP BY p.platform_name, d.year ORDER BY p.platform_name, d.year""")

PLATFORM_YOY_GROWTH = (
    STAR_PREFIX + f""",
y AS (
SELECT p.platform_name, d.year, {_dsum('f.earnings_usd')} AS total_earnings
FROM fact f JOIN platforms p ON f.platform_id = p.platform_id JOIN calendar_days d ON f.date_id = d.date_id
GROUP BY p.platform_name, d.year)
SELECT y.platform_name, y.year, y.total_earnings, prev.total_earnings AS prev_year_earnings,
  CASE WHEN prev.total_earnings <> 0 THEN (y.total_earnings - prev.total_earnings) / prev.total_earnings END
    AS yoy_growth
FROM y LEFT JOIN y prev ON prev.platform_name = y.platform_name AND prev.year = y.year - 1
ORDER BY y.platform_name, y.year"""
)

WORKER_RETENTION = _star(f"""SELECT w.experience_level, count(DISTINCT f.worker_id) AS worker_count,
  {_davg('f.rehire_rate')} AS avg_rehire_rate, {_davg('f.client_rating')} AS avg_client_rating
FROM fact f JOIN w ON f.worker_id = w.worker_id GROUP BY w.experience_level""")

WEEKEND_VS_WEEKDAY = _star(f"""SELECT d.is_weekend, CASE WHEN d.is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  count(*) AS job_count, {_davg('f.earnings_usd')} AS avg_earnings, {_dsum('f.earnings_usd')} AS total_earnings
FROM fact f JOIN calendar_days d ON f.date_id = d.date_id GROUP BY d.is_weekend ORDER BY d.is_weekend""")

REGION_EARNINGS_VS_COST = _star(f"""SELECT r.region, {_davg('f.earnings_usd')} AS avg_earnings, r.cost_of_living_index
FROM fact f JOIN market_regions r ON f.region_id = r.region_id
GROUP BY r.region_id, r.region, r.cost_of_living_index""")

TOP_WORKERS = _star(f"""SELECT w.worker_id, w.experience_level, w.primary_skill, {_dsum('f.earnings_usd')} AS total_earnings
FROM fact f JOIN w ON f.worker_id = w.worker_id
GROUP BY w.worker_id, w.experience_level, w.primary_skill
ORDER BY total_earnings DESC NULLS LAST, w.worker_id NULLS FIRST, w.experience_level NULLS FIRST,
  w.primary_skill NULLS FIRST LIMIT 10""")

TOP_WORKERS_WITH_RATE = (
    STAR_PREFIX + f""",
wp AS ({_WP_BODY})
SELECT worker_id, experience_level, total_earnings, avg_hourly_rate FROM wp
ORDER BY total_earnings DESC NULLS LAST, worker_id NULLS FIRST, experience_level NULLS FIRST,
  primary_skill NULLS FIRST LIMIT 10"""
)

PLATFORM_RANKING = STAR_PREFIX + f""",
ps AS ({PLATFORM_SUMMARY[len(STAR_PREFIX) + 1:]})
SELECT platform_name, total_jobs, avg_earnings, avg_client_rating FROM ps
ORDER BY avg_earnings DESC NULLS LAST, platform_name"""

MONTHLY_REPORT = STAR_PREFIX + f""",
mt AS ({MONTHLY_TRENDS[len(STAR_PREFIX) + 1:]})
SELECT year, month_name, total_earnings, active_workers FROM mt ORDER BY year, month_number"""

REGION_RANKING = STAR_PREFIX + f""",
ra AS ({REGIONAL_ANALYSIS[len(STAR_PREFIX) + 1:]})
SELECT region, avg_earnings, cost_of_living_index, earnings_vs_col_ratio FROM ra
ORDER BY earnings_vs_col_ratio DESC NULLS LAST, region"""

HIGH_PERFORMERS = STAR_PREFIX + f""",
wp AS ({_WP_BODY})
SELECT * FROM wp WHERE primary_skill = 'Web Development' AND avg_success_rate > 80
ORDER BY total_earnings DESC NULLS LAST, worker_id, experience_level NULLS FIRST"""

PREVIEW_ROWS = _star("SELECT * FROM fact ORDER BY job_id LIMIT 5")

UNMAPPED_KEYS = _star("""SELECT 'platform_id' AS key_column, count(*) FILTER (WHERE platform_id IS NULL) AS unmapped_count FROM fact
UNION ALL SELECT 'region_id', count(*) FILTER (WHERE region_id IS NULL) FROM fact
UNION ALL SELECT 'project_id', count(*) FILTER (WHERE project_id IS NULL) FROM fact""")

ORPHAN_COUNTS = STAR_PREFIX + """,
c AS (
  SELECT 'orphan_workers' AS check_name,
    (SELECT count(*) FROM fact f WHERE f.worker_id IS NULL OR NOT EXISTS (SELECT 1 FROM w WHERE w.worker_id = f.worker_id))
      AS orphan_count
  UNION ALL SELECT 'orphan_platforms',
    (SELECT count(*) FROM fact f WHERE f.platform_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM platforms p WHERE p.platform_id = f.platform_id))
  UNION ALL SELECT 'orphan_dates',
    (SELECT count(*) FROM fact f WHERE f.date_id IS NULL
      OR NOT EXISTS (SELECT 1 FROM calendar_days d WHERE d.date_id = f.date_id)))
SELECT check_name, orphan_count, (SELECT sum(orphan_count) FROM c) = 0 AS passed FROM c"""

FOREIGN_KEY_VIOLATIONS = _star("""SELECT job_id, 'worker_id' AS key_column, worker_id AS key_value FROM fact f
  WHERE worker_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM w WHERE w.worker_id = f.worker_id)
UNION ALL SELECT job_id, 'platform_id', CAST(platform_id AS VARCHAR) FROM fact f
  WHERE platform_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM platforms p WHERE p.platform_id = f.platform_id)
UNION ALL SELECT job_id, 'region_id', CAST(region_id AS VARCHAR) FROM fact f
  WHERE region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM market_regions r WHERE r.region_id = f.region_id)
UNION ALL SELECT job_id, 'project_id', CAST(project_id AS VARCHAR) FROM fact f
  WHERE project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects j WHERE j.project_id = f.project_id)
UNION ALL SELECT job_id, 'date_id', CAST(date_id AS VARCHAR) FROM fact f
  WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days d WHERE d.date_id = f.date_id)""")


def _dup(table: str, src: str, keys: list[str]) -> str:
    kv = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, {kv} AS key_value, "
            f"count(*) AS occurrences FROM {src} WHERE {nn} GROUP BY {', '.join(keys)} HAVING count(*) > 1")


UNIQUE_VIOLATIONS = _star("\nUNION ALL ".join([
    _dup("dim_worker", "w", ["worker_id"]),
    _dup("dim_platform", "platforms", ["platform_id"]),
    _dup("dim_platform", "platforms", ["platform_name"]),
    _dup("dim_region", "market_regions", ["region_id"]),
    _dup("dim_region", "market_regions", ["region"]),
    _dup("dim_project", "projects", ["project_id"]),
    _dup("dim_project", "projects", ["project_type", "job_category"]),
    _dup("dim_date", "calendar_days", ["date_id"]),
    _dup("dim_date", "calendar_days", ["full_date"]),
    _dup("fact_job_earnings", "fact", ["job_id"]),
]))

_REQUIRED = {
    "dim_worker": ("w", ["worker_id"]),
    "dim_platform": ("platforms", ["platform_id", "platform_name"]),
    "dim_region": ("market_regions", ["region_id", "region"]),
    "dim_project": ("projects", ["project_id", "project_type", "job_category"]),
    "dim_date": ("calendar_days", ["date_id", "full_date", "year", "quarter", "month_number", "month_name",
                                   "day_of_week", "is_weekend", "is_holiday"]),
    "fact_job_earnings": ("fact", ["job_id", "worker_id", "date_id", "is_gap_day"]),
}

NOT_NULL_VIOLATIONS = _star("SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {src}"
    for t, (src, cols) in _REQUIRED.items() for c in cols
) + ") WHERE null_count > 0")

_FACT_RULES = [
    ("earnings_usd", "earnings_usd >= 0"), ("job_duration_days", "job_duration_days > 0"),
    ("hourly_rate", "hourly_rate >= 0"), ("job_success_rate", "job_success_rate BETWEEN 0 AND 100"),
    ("client_rating", "client_rating BETWEEN 0 AND 5"), ("rehire_rate", "rehire_rate BETWEEN 0 AND 100"),
    ("marketing_spend", "marketing_spend >= 0"), ("is_gap_day", "is_gap_day IN (0, 1)"),
]
_DATE_RULES = [
    ("is_weekend", "is_weekend IN (0, 1)"), ("is_holiday", "is_holiday IN (0, 1)"),
    ("month_number", "month_number BETWEEN 1 AND 12"), ("quarter", "quarter BETWEEN 1 AND 4"),
]

CHECK_VIOLATIONS = _star("\nUNION ALL ".join(
    [f"SELECT 'fact_job_earnings' AS table_name, CAST(job_id AS VARCHAR) AS row_key, '{c}' AS rule FROM fact "
     f"WHERE {c} IS NOT NULL AND NOT ({cond})" for c, cond in _FACT_RULES]
    + [f"SELECT 'dim_date', CAST(date_id AS VARCHAR), '{c}' FROM calendar_days "
       f"WHERE {c} IS NOT NULL AND NOT ({cond})" for c, cond in _DATE_RULES]
))

ENFORCE_CONSTRAINTS = STAR_PREFIX + f""",
fk AS ({FOREIGN_KEY_VIOLATIONS[len(STAR_PREFIX) + 1:]}),
uq AS ({UNIQUE_VIOLATIONS[len(STAR_PREFIX) + 1:]}),
nn AS ({NOT_NULL_VIOLATIONS[len(STAR_PREFIX) + 1:]}),
ck AS ({CHECK_VIOLATIONS[len(STAR_PREFIX) + 1:]}),
c AS (
  SELECT 'foreign_key' AS "constraint", (SELECT count(*) FROM fk) AS violations
  UNION ALL SELECT 'unique', (SELECT coalesce(sum(occurrences - 1), 0) FROM uq)
  UNION ALL SELECT 'not_null', (SELECT coalesce(sum(null_count), 0) FROM nn)
  UNION ALL SELECT 'check', (SELECT count(*) FROM ck))
SELECT "constraint", CAST(violations AS BIGINT) AS violations,
  CASE WHEN (SELECT sum(violations) FROM c) = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status FROM c"""

ORPHAN_WORKERS = STAR_PREFIX + """,
o AS (SELECT DISTINCT worker_id FROM fact WHERE worker_id IS NOT NULL EXCEPT SELECT worker_id FROM w)
SELECT worker_id, (SELECT count(*) FROM o) AS orphan_count FROM o ORDER BY worker_id LIMIT 5"""

MARKETING_EFFECTIVENESS = _star(f"""SELECT p.platform_name, count(*) AS jobs_with_spend,
  {_dsum('f.earnings_usd')} AS total_earnings, {_dsum('f.marketing_spend')} AS total_marketing_spend,
  CASE WHEN {_dsum('f.marketing_spend')} <> 0 THEN {_dsum('f.earnings_usd')} / {_dsum('f.marketing_spend')} END
    AS earnings_per_spend
FROM fact f JOIN platforms p ON f.platform_id = p.platform_id
WHERE f.earnings_usd IS NOT NULL AND f.marketing_spend IS NOT NULL
GROUP BY p.platform_id, p.platform_name""")

SEASONAL_TRENDS = _star(f"""SELECT d.year, d.quarter, count(*) AS total_jobs, {_dsum('f.earnings_usd')} AS total_earnings,
  {_davg('f.earnings_usd')} AS avg_earnings
FROM fact f JOIN calendar_days d ON f.date_id = d.date_id GROUP BY d.year, d.quarter ORDER BY d.year, d.quarter""")

EXPERIENCE_EARNINGS = _star(f"""SELECT w.experience_level, count(*) AS job_count, {_davg('f.earnings_usd')} AS avg_earnings,
  median(f.earnings_usd) AS median_earnings
FROM fact f JOIN w ON f.worker_id = w.worker_id GROUP BY w.experience_level""")

FLAG_OUTLIERS = STAR_PREFIX + """,
q AS (SELECT quantile_cont(earnings_usd, 0.25) AS q1, quantile_cont(earnings_usd, 0.75) AS q3 FROM fact)
SELECT f.job_id, f.earnings_usd,
  CASE WHEN f.earnings_usd IS NULL THEN NULL
       ELSE f.earnings_usd < q.q1 - 1.5 * (q.q3 - q.q1) OR f.earnings_usd > q.q3 + 1.5 * (q.q3 - q.q1) END
    AS is_outlier
FROM fact f CROSS JOIN q"""

WORKER_INCOME_GAPS = _star("""
, days AS (SELECT DISTINCT worker_id, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS day FROM fact WHERE is_gap_day = 0),
spaced AS (SELECT *, lag(day) OVER (PARTITION BY worker_id ORDER BY day) + 1 AS start FROM days),
gaps AS (SELECT *, CASE WHEN day > start THEN day - start END AS gap FROM spaced)
SELECT worker_id, min(day) AS first_income_day, max(day) AS last_income_day, count(*) AS income_days,
  count(gap) AS gap_count, coalesce(sum(gap), 0)::BIGINT AS gap_days, coalesce(max(gap), 0) AS longest_gap_days,
  min(start) FILTER (gap = longest) AS longest_gap_start
FROM (SELECT *, max(gap) OVER (PARTITION BY worker_id) AS longest FROM gaps) GROUP BY worker_id""")

CLIENT_REGION_MIX = _star("""
, n AS (SELECT worker_id, region_id, count(*) AS job_count FROM fact WHERE region_id IS NOT NULL GROUP BY ALL)
SELECT worker_id, region_id, region, job_count,
  job_count / sum(job_count) OVER (PARTITION BY worker_id) AS job_share,
  max(job_count) OVER (PARTITION BY worker_id) / sum(job_count) OVER (PARTITION BY worker_id) AS top_share
FROM n JOIN market_regions USING (region_id)""")

VALUE_COUNTS = _star("""SELECT is_gap_day, count(*) AS count FROM fact WHERE is_gap_day IS NOT NULL
GROUP BY is_gap_day ORDER BY count DESC, is_gap_day""")

_FM = ["earnings_usd", "job_completed", "job_duration_days", "hourly_rate", "job_success_rate", "client_rating",
       "rehire_rate", "marketing_spend"]


def _describe_one(c: str) -> str:
    d = f"CAST({c} AS DECIMAL(28,4))"
    s1 = f"CAST(SUM({d}) AS DOUBLE)"
    n = f"COUNT({c})"
    return (f"SELECT '{c}' AS measure, {n} AS count, {s1} / NULLIF({n}, 0) AS mean, "
            f"stddev_samp({c}) AS std, "
            f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
            f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM fact")


DESCRIBE_MEASURES = _star("\nUNION ALL ".join(_describe_one(c) for c in _FM))

TABLE_ROW_COUNTS = _star("""SELECT 'dim_worker' AS table_name, (SELECT count(*) FROM w) AS record_count
UNION ALL SELECT 'dim_platform', (SELECT count(*) FROM platforms)
UNION ALL SELECT 'dim_region', (SELECT count(*) FROM market_regions)
UNION ALL SELECT 'dim_project', (SELECT count(*) FROM projects)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM calendar_days)
UNION ALL SELECT 'fact_job_earnings', (SELECT count(*) FROM fact)""")

PROFILE_DUPLICATES = """SELECT sum(n) AS total_rows, count(job_id) AS distinct_keys, sum(n - 1) AS duplicate_rows
FROM (SELECT job_id, count(*) AS n FROM job_transactions GROUP BY job_id)"""

_RAW_COLS = ["job_id", "worker_id", "work_date", "platform", "client_region", "project_type", "job_category",
             "payment_method", "earnings_usd", "job_completed", "job_duration_days", "hourly_rate",
             "job_success_rate", "client_rating", "rehire_rate", "marketing_spend", "load_seq", "ingested_at"]
_DOUBLE_COLS = {"earnings_usd", "hourly_rate", "job_success_rate", "client_rating", "rehire_rate", "marketing_spend"}


def _miss(c: str) -> str:
    return f"{c} IS NULL OR isnan({c})" if c in _DOUBLE_COLS else f"{c} IS NULL"


PROFILE_MISSING = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_miss(c)}) AS missing_count, "
    f"round_even(100.0 * count(*) FILTER (WHERE {_miss(c)}) / count(*), 2) AS missing_pct FROM job_transactions"
    for c in _RAW_COLS
) + ") WHERE missing_count > 0"

PROFILE_WHITESPACE = f"""WITH p AS (SELECT load_seq, job_category FROM job_transactions
  WHERE job_category IS NOT NULL AND job_category <> trim(job_category, {WS}))
SELECT CAST(row_number() OVER (ORDER BY load_seq) AS INTEGER) AS sample_rank, load_seq, job_category,
  (SELECT count(*) FROM p) AS padded_count
FROM p ORDER BY load_seq LIMIT 3"""

PROFILE_DISTINCT_VALUES = "WITH " + ",\n".join([RAW_CTE, KEPT_CTE]) + f""",
pa AS (
  SELECT DISTINCT alias, canonical FROM (
    SELECT lower(platform_name) AS alias, platform_name AS canonical FROM platforms
    UNION ALL SELECT upper(platform_name), platform_name FROM platforms) WHERE alias <> canonical),
ra AS (
  SELECT DISTINCT alias, canonical FROM (
    SELECT lower(region) AS alias, region AS canonical FROM market_regions
    UNION ALL SELECT upper(region), region FROM market_regions) WHERE alias <> canonical),
cl AS (
  SELECT trim(coalesce(pa.canonical, k.platform), {WS}) AS platform,
    trim(coalesce(ra.canonical, k.client_region), {WS}) AS client_region
  FROM kept k LEFT JOIN pa ON k.platform = pa.alias LEFT JOIN ra ON k.client_region = ra.alias)
SELECT DISTINCT 'platform' AS column_name, 'raw' AS stage, platform AS value FROM job_transactions
UNION SELECT DISTINCT 'client_region', 'raw', client_region FROM job_transactions
UNION SELECT DISTINCT 'platform', 'clean', platform FROM cl
UNION SELECT DISTINCT 'client_region', 'clean', client_region FROM cl"""

DATA_QUALITY_REPORT = STAR_PREFIX + f""",
d AS (SELECT job_id, count(*) AS n FROM job_transactions GROUP BY job_id),
m AS ({PROFILE_MISSING}),
o AS (SELECT DISTINCT worker_id FROM fact WHERE worker_id IS NOT NULL EXCEPT SELECT worker_id FROM w),
q AS (SELECT CASE WHEN worker_id IS NULL THEN 'null_worker_id' ELSE 'invalid_work_date' END AS reason
      FROM kept WHERE worker_id IS NULL OR ({DATE_ID}) IS NULL)
SELECT 'total_rows' AS metric, 'job_id' AS subject, CAST((SELECT sum(n) FROM d) AS BIGINT) AS value
UNION ALL SELECT 'distinct_keys', 'job_id', (SELECT count(job_id) FROM d)
UNION ALL SELECT 'duplicate_rows', 'job_id', CAST((SELECT sum(n - 1) FROM d) AS BIGINT)
UNION ALL SELECT 'missing', column_name, missing_count FROM m
UNION ALL SELECT 'padded', 'job_category', (SELECT count(*) FROM job_transactions
  WHERE job_category IS NOT NULL AND job_category <> trim(job_category, {WS}))
UNION ALL SELECT 'unmapped', 'platform_id', (SELECT count(*) FROM fact WHERE platform_id IS NULL)
UNION ALL SELECT 'unmapped', 'region_id', (SELECT count(*) FROM fact WHERE region_id IS NULL)
UNION ALL SELECT 'unmapped', 'project_id', (SELECT count(*) FROM fact WHERE project_id IS NULL)
UNION ALL SELECT 'orphan_workers', 'worker_id', (SELECT count(*) FROM o)
UNION ALL SELECT 'quarantined', 'null_worker_id', (SELECT count(*) FROM q WHERE reason = 'null_worker_id')
UNION ALL SELECT 'quarantined', 'invalid_work_date', (SELECT count(*) FROM q WHERE reason = 'invalid_work_date')"""

LATE_ARRIVALS = f"""WITH r AS (
  SELECT strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS arrival_month,
    datediff('day', {WORK_DAY}, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS lag
  FROM job_transactions)
SELECT arrival_month, count(*) AS records, count(lag) AS dated_records,
  count(*) FILTER (WHERE lag > 30) AS late_records, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r GROUP BY arrival_month ORDER BY arrival_month"""

WORKER_MONTHLY_EARNINGS = STAR_PREFIX + f""",
m AS (SELECT worker_id, CAST(floor(date_id / 100) AS INTEGER) AS month, count(*) AS total_jobs,
        {_dsum('earnings_usd')} AS total_earnings
      FROM fact WHERE worker_id IS NOT NULL GROUP BY worker_id, CAST(floor(date_id / 100) AS INTEGER))
SELECT a.worker_id, CAST(floor(a.month / 100) AS INTEGER) AS year, CAST(a.month % 100 AS INTEGER) AS month_number,
  a.total_jobs, a.total_earnings, b.total_earnings AS prev_month_earnings,
  a.total_earnings - b.total_earnings AS earnings_change
FROM m a LEFT JOIN m b ON a.worker_id = b.worker_id
  AND floor(b.month / 100) * 12 + b.month % 100 + 1 = floor(a.month / 100) * 12 + a.month % 100"""

CALENDAR_DIMENSION = f"""WITH y AS (SELECT min(year({WORK_DAY})) AS lo, max(year({WORK_DAY})) AS hi FROM job_transactions)
SELECT c.date_id, c.full_date, c.year, c.quarter, c.month_number, c.month_name, c.day_of_week, c.is_weekend,
  c.is_holiday
FROM calendar_days c, y WHERE c.year BETWEEN y.lo AND y.hi"""

PLATFORM_SHARE_BY_REGION = STAR_PREFIX + """,
rp AS (
  SELECT r.region_id, r.region, p.platform_name, count(*) AS jobs,
    SUM(CAST(f.earnings_usd AS DECIMAL(28,4))) AS s_earn
  FROM fact f JOIN market_regions r ON f.region_id = r.region_id JOIN platforms p ON f.platform_id = p.platform_id
  GROUP BY r.region_id, r.region, p.platform_id, p.platform_name)
SELECT region, platform_name, jobs, CAST(s_earn AS DOUBLE) AS total_earnings,
  jobs / sum(jobs) OVER (PARTITION BY region_id) AS job_share,
  CASE WHEN CAST(sum(s_earn) OVER (PARTITION BY region_id) AS DOUBLE) <> 0
       THEN CAST(s_earn AS DOUBLE) / CAST(sum(s_earn) OVER (PARTITION BY region_id) AS DOUBLE) END AS earnings_share
FROM rp"""

WORKER_CHURN = STAR_PREFIX + """,
a AS (SELECT DISTINCT platform_id, worker_id, CAST(floor(date_id / 100) AS INTEGER) AS month
      FROM fact WHERE platform_id IS NOT NULL AND worker_id IS NOT NULL),
ai AS (SELECT *, CAST(floor(month / 100) * 12 + month % 100 AS INTEGER) AS m FROM a),
l AS (SELECT max(m) AS last FROM ai),
pm AS (SELECT x.platform_id, x.month, x.m, count(*) AS active_workers, count(y.worker_id) AS retained
       FROM ai x LEFT JOIN ai y ON y.platform_id = x.platform_id AND y.worker_id = x.worker_id AND y.m = x.m + 1
       GROUP BY x.platform_id, x.month, x.m)
SELECT p.platform_name, CAST(floor(pm.month / 100) AS INTEGER) AS year, CAST(pm.month % 100 AS INTEGER) AS month_number,
  pm.active_workers,
  CASE WHEN pm.m < l.last THEN pm.retained END AS retained_workers,
  pm.active_workers - CASE WHEN pm.m < l.last THEN pm.retained END AS churned_workers,
  (pm.active_workers - CASE WHEN pm.m < l.last THEN pm.retained END) / pm.active_workers AS churn_rate
FROM pm CROSS JOIN l JOIN platforms p ON pm.platform_id = p.platform_id
ORDER BY 1, 2, 3"""

AUDIT_COLUMNS = """SELECT DISTINCT worker_id, experience_level, primary_skill,
  TIMESTAMP '2027-01-01 00:00:00' AS created_at, TIMESTAMP '2027-01-01 00:00:00' AS updated_at
FROM workers"""

LAYOUT_AND_STATS = _star("SELECT *, CAST(floor(date_id / 100) AS INTEGER) AS date_month FROM fact")

LOAD_FACT = _star("SELECT 'fact_job_earnings' AS table_name, count(*) AS rows_loaded FROM fact")

LOAD_DIMENSION = _star("""SELECT 'dim_worker' AS table_name, (SELECT count(*) FROM w) AS rows_loaded
UNION ALL SELECT 'dim_platform', (SELECT count(*) FROM platforms)
UNION ALL SELECT 'dim_region', (SELECT count(*) FROM market_regions)
UNION ALL SELECT 'dim_project', (SELECT count(*) FROM projects)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM calendar_days)""")

# Query name -> expected-result SQL.
QUERIES = {
    "build_fact": BUILD_FACT,
    "etl_end_to_end": BUILD_FACT,
    "read_cleaned_tables": BUILD_FACT,
    "dedup_keep_first": DEDUP_KEEP_FIRST,
    "impute_median": IMPUTE_MEDIAN,
    "standardize_aliases": STANDARDIZE_ALIASES,
    "trim_text": TRIM_TEXT,
    "cleaning_summary": CLEANING_SUMMARY,
    "conform_dimension": CONFORM_DIMENSION,
    "normalize_keys": NORMALIZE_KEYS,
    "derive_date_key": DERIVE_DATE_KEY,
    "flag_gap_day": FLAG_GAP_DAY,
    "quarantine_invalid_jobs": QUARANTINE_INVALID_JOBS,
    "data_quality_report": DATA_QUALITY_REPORT,
    "flag_outliers": FLAG_OUTLIERS,
    "platform_yoy_growth": PLATFORM_YOY_GROWTH,
    "marketing_effectiveness": MARKETING_EFFECTIVENESS,
    "seasonal_trends": SEASONAL_TRENDS,
    "experience_earnings": EXPERIENCE_EARNINGS,
    "read_job_transactions": READ_JOB_TRANSACTIONS,
    "read_workers": READ_WORKERS,
    "profile_duplicates": PROFILE_DUPLICATES,
    "profile_missing": PROFILE_MISSING,
    "profile_distinct_values": PROFILE_DISTINCT_VALUES,
    "profile_whitespace": PROFILE_WHITESPACE,
    "value_counts": VALUE_COUNTS,
    "describe_measures": DESCRIBE_MEASURES,
    "worker_income_gaps": WORKER_INCOME_GAPS,
    "client_region_mix_by_worker": CLIENT_REGION_MIX,
    "table_row_counts": TABLE_ROW_COUNTS,
    "full_refresh": TABLE_ROW_COUNTS,
    "platform_yearly_earnings": PLATFORM_YEARLY_EARNINGS,
    "worker_retention": WORKER_RETENTION,
    "weekend_vs_weekday": WEEKEND_VS_WEEKDAY,
    "avg_earnings_by_platform": AVG_EARNINGS_BY_PLATFORM,
    "region_earnings_vs_cost": REGION_EARNINGS_VS_COST,
    "top_workers": TOP_WORKERS,
    "top_workers_with_rate": TOP_WORKERS_WITH_RATE,
    "platform_ranking": PLATFORM_RANKING,
    "monthly_report": MONTHLY_REPORT,
    "region_ranking": REGION_RANKING,
    "lookup_platform": LOOKUP_PLATFORM,
    "lookup_region": LOOKUP_REGION,
    "lookup_project": LOOKUP_PROJECT,
    "job_earnings_detailed": JOB_EARNINGS_DETAILED,
    "platform_summary": PLATFORM_SUMMARY,
    "worker_performance": WORKER_PERFORMANCE,
    "regional_analysis": REGIONAL_ANALYSIS,
    "monthly_trends": MONTHLY_TRENDS,
    "platform_comparison": PLATFORM_COMPARISON,
    "high_performers": HIGH_PERFORMERS,
    "preview_rows": PREVIEW_ROWS,
    "unmapped_keys": UNMAPPED_KEYS,
    "orphan_counts": ORPHAN_COUNTS,
    "foreign_key_violations": FOREIGN_KEY_VIOLATIONS,
    "unique_violations": UNIQUE_VIOLATIONS,
    "not_null_violations": NOT_NULL_VIOLATIONS,
    "check_violations": CHECK_VIOLATIONS,
    "enforce_constraints": ENFORCE_CONSTRAINTS,
    "orphan_workers": ORPHAN_WORKERS,
    "stream_fact_ingest": BUILD_FACT,
    "late_arrivals": LATE_ARRIVALS,
    "calendar_dimension": CALENDAR_DIMENSION,
    "platform_share_by_region": PLATFORM_SHARE_BY_REGION,
    "worker_churn": WORKER_CHURN,
    "audit_columns": AUDIT_COLUMNS,
    "layout_and_stats": LAYOUT_AND_STATS,
    "load_fact": LOAD_FACT,
    "load_dimension": LOAD_DIMENSION,
    "export_cleaned_tables": TABLE_ROW_COUNTS,
    "worker_monthly_earnings": WORKER_MONTHLY_EARNINGS,
}
