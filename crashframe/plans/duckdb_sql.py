"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

Each constant is a self-contained DuckDB query over the raw tables
``nyc_crashes``, ``srb_crashes`` and ``feed_lines`` registered as views. The
two cleaning statements are written independently of the Spark expressions
and reused as common table expressions by the report statements.
"""

from __future__ import annotations

from crashframe.schemas import (
    NYC_COUNT_COLUMNS,
    NYC_FACTOR_COLUMNS,
    NYC_INJURED_COLUMNS,
    NYC_KILLED_COLUMNS,
    NYC_NAME_COLUMNS,
    NYC_RAW_COLUMNS,
    NYC_VEHICLE_COLUMNS,
)


def _duckdb_title_case(col: str) -> str:
    """DuckDB text of the name normalization: collapse white space, trim, capitalise each word."""
    words = f"string_split(trim(regexp_replace({col}, '[\\s\\x1c-\\x1f]+', ' ', 'g')), ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def _duckdb_digits(col: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[0-9]+') THEN TRY_CAST(trim({col}) AS {type_name}) END"


def _duckdb_decimal(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim({col}) AS FLOAT) END"


_NYC_DATE_SQL = (
    "CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END"
)
_NYC_TIME_SQL = "CASE WHEN length(crash_time) < 5 THEN '0' || crash_time ELSE crash_time END"


def _nyc_select_sql() -> str:
    cols = []
    for c in NYC_RAW_COLUMNS:
        if c == "zip_code":
            continue
        if c == "crash_date":
            expr = _NYC_DATE_SQL
        elif c == "crash_time":
            expr = _NYC_TIME_SQL
        elif c in ("latitude", "longitude"):
            expr = _duckdb_decimal(c)
        elif c in NYC_COUNT_COLUMNS:
            expr = _duckdb_digits(c, "INTEGER")
        elif c == "collision_id":
            expr = _duckdb_digits(c, "BIGINT")
        elif c in NYC_NAME_COLUMNS:
            expr = f"coalesce({_duckdb_title_case(c)}, '-')"
        elif c in NYC_FACTOR_COLUMNS or c in NYC_VEHICLE_COLUMNS:
            expr = f"coalesce({c}, '-')"
        else:
            expr = c
        cols.append(f"{expr} AS {c}")
    time_ok = f"regexp_full_match({_NYC_TIME_SQL}, '([01][0-9]|2[0-3]):[0-5][0-9]')"
    t = _NYC_TIME_SQL
    cols.append(
        f"CASE WHEN {time_ok} THEN make_timestamp(year({_NYC_DATE_SQL}), month({_NYC_DATE_SQL}), "
        f"day({_NYC_DATE_SQL}), CAST(substr({t}, 1, 2) AS INTEGER), CAST(substr({t}, 4, 2) AS INTEGER), 0) END "
        "AS timestamp"
    )
    killed = " + ".join(_duckdb_digits(c, "INTEGER") for c in NYC_KILLED_COLUMNS)
    injured = " + ".join(_duckdb_digits(c, "INTEGER") for c in NYC_INJURED_COLUMNS)
    cols.append(f"{killed} AS Total_fatalities")
    cols.append(f"{injured} AS Total_injuries")
    return "SELECT " + ",\n  ".join(cols) + "\nFROM nyc_crashes"


# DuckDB SQL of clean_nyc over the raw ``nyc_crashes`` table.
CLEAN_NYC_SQL = _nyc_select_sql()

_SRB_TS_SQL = (
    "CASE WHEN regexp_full_match(_c3, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4},([01][0-9]|2[0-3]):[0-5][0-9]') "
    "THEN try_strptime(_c3, '%d.%m.%Y,%H:%M') END"
)

# DuckDB SQL of clean_srb over the raw ``srb_crashes`` table.
CLEAN_SRB_SQL = f"""SELECT
  {_duckdb_digits('_c0', 'BIGINT')} AS id,
  {_duckdb_title_case('_c1')} AS policijska_uprava,
  {_duckdb_title_case('_c2')} AS opstina,
  CAST({_SRB_TS_SQL} AS DATE) AS crash_date,
  {_duckdb_decimal('_c4')} AS longitude,
  {_duckdb_decimal('_c5')} AS latitude,
  _c6 AS damage,
  _c7 AS broj_vozila,
  CAST({_SRB_TS_SQL} AS TIMESTAMP) AS timestamp
FROM srb_crashes"""

_WITH_CLEAN = f"WITH clean_nyc AS (\n{CLEAN_NYC_SQL}\n),\nclean_srb AS (\n{CLEAN_SRB_SQL}\n)"

_HH_MM = "'([01][0-9]|2[0-3]):[0-5][0-9]'"

_STACKED = f"""stacked AS (
  SELECT 'nyc' AS region, crash_date,
    CASE WHEN regexp_full_match(crash_time, {_HH_MM}) THEN CAST(substr(crash_time, 1, 2) AS INTEGER) END AS hour,
    collision_id AS id
  FROM clean_nyc
  UNION ALL
  SELECT 'srb' AS region, crash_date, CAST(hour(timestamp) AS INTEGER) AS hour, id FROM clean_srb
)"""

_PERIOD = (
    "CASE WHEN hour < 4 THEN 'Ponoc' WHEN hour < 8 THEN 'Zora' WHEN hour < 12 THEN 'Jutro' "
    "WHEN hour < 16 THEN 'Podne' WHEN hour < 20 THEN 'Predvece' ELSE 'Uvece' END"
)

_DATE_PARTS = {
    "quarter": "quarter(crash_date)",
    "iso_week": "weekofyear(crash_date)",
    "day_of_year": "dayofyear(crash_date)",
    "day_of_month": "day(crash_date)",
    "month": "month(crash_date)",
    "day_name": "dayname(crash_date)",
    "is_weekend": "isodow(crash_date) >= 6",
    "flag": "CAST(CASE WHEN day(crash_date) BETWEEN 5 AND 9 THEN 0 ELSE 1 END AS DOUBLE)",
}


def _share_by_region(key_expr: str, name: str, known_only: bool) -> str:
    where = "WHERE k IS NOT NULL" if known_only else ""
    return f"""{_WITH_CLEAN},
{_STACKED},
keyed AS (SELECT region, {key_expr} AS k FROM stacked),
counts AS (SELECT region, k, count(*) AS n FROM keyed {where} GROUP BY region, k),
totals AS (SELECT region, sum(n) AS total FROM counts GROUP BY region)
SELECT c.region, c.k AS {name}, c.n, CAST(c.n AS DOUBLE) * 100 / t.total AS pct
FROM counts c JOIN totals t USING (region)
WHERE c.k IS NOT NULL"""


def _compare(distribution_sql: str, name: str) -> str:
    return f"""WITH dist AS (
{distribution_sql}
)
SELECT {name},
  coalesce(sum(n) FILTER (WHERE region = 'nyc'), 0) AS nyc_n,
  coalesce(sum(pct) FILTER (WHERE region = 'nyc'), 0.0) AS nyc_pct,
  coalesce(sum(n) FILTER (WHERE region = 'srb'), 0) AS srb_n,
  coalesce(sum(pct) FILTER (WHERE region = 'srb'), 0.0) AS srb_pct
FROM dist GROUP BY {name}"""


CRASHES_BY_QUARTER_SQL = _share_by_region(_DATE_PARTS["quarter"], "quarter", False)
CRASHES_BY_ISO_WEEK_SQL = _share_by_region(_DATE_PARTS["iso_week"], "iso_week", False)
CRASHES_BY_DAY_OF_YEAR_SQL = _share_by_region(_DATE_PARTS["day_of_year"], "day_of_year", False)
CRASHES_BY_DAY_OF_MONTH_SQL = _share_by_region(_DATE_PARTS["day_of_month"], "day_of_month", False)
CRASHES_BY_MONTH_SQL = _share_by_region(_DATE_PARTS["month"], "month", False)
CRASHES_BY_DAY_NAME_SQL = _share_by_region(_DATE_PARTS["day_name"], "day_name", False)
CRASHES_BY_WEEKEND_SQL = _share_by_region(_DATE_PARTS["is_weekend"], "is_weekend", False)
CRASHES_BY_MONTH_DAY_FLAG_SQL = _share_by_region(_DATE_PARTS["flag"], "flag", False)
CRASHES_BY_HOUR_SQL = _share_by_region("hour", "hour", True)
CRASHES_BY_PERIOD_SQL = _share_by_region(f"CASE WHEN hour IS NOT NULL THEN {_PERIOD} END", "period", True)

CRASHES_BY_DATE_SQL = f"""{_WITH_CLEAN},
{_STACKED}
SELECT region, crash_date, count(*) AS n FROM stacked WHERE crash_date IS NOT NULL GROUP BY region, crash_date"""

CRASHES_BY_DAY_AND_HOUR_SQL = f"""{_WITH_CLEAN},
{_STACKED}
SELECT region, dayname(crash_date) AS day_name, hour, count(*) AS n
FROM stacked WHERE crash_date IS NOT NULL AND hour IS NOT NULL
GROUP BY region, dayname(crash_date), hour"""

COMPARE_REGIONS_BY_MONTH_SQL = _compare(CRASHES_BY_MONTH_SQL, "month")
COMPARE_REGIONS_BY_QUARTER_SQL = _compare(CRASHES_BY_QUARTER_SQL, "quarter")
COMPARE_REGIONS_BY_DAY_NAME_SQL = _compare(CRASHES_BY_DAY_NAME_SQL, "day_name")
COMPARE_REGIONS_BY_PERIOD_SQL = _compare(CRASHES_BY_PERIOD_SQL, "period")
COMPARE_REGIONS_BY_HOUR_SQL = _compare(CRASHES_BY_HOUR_SQL, "hour")
COMPARE_REGIONS_BY_ISO_WEEK_SQL = _compare(CRASHES_BY_ISO_WEEK_SQL, "iso_week")
COMPARE_REGIONS_BY_DAY_OF_MONTH_SQL = _compare(CRASHES_BY_DAY_OF_MONTH_SQL, "day_of_month")
COMPARE_REGIONS_BY_WEEKEND_SQL = _compare(CRASHES_BY_WEEKEND_SQL, "is_weekend")

# City reports.
NYC_FATALITIES_PER_CRASH_SQL = f"{_WITH_CLEAN}\nSELECT crash_date, Total_fatalities FROM clean_nyc"
NYC_INJURIES_PER_CRASH_SQL = f"{_WITH_CLEAN}\nSELECT crash_date, Total_injuries FROM clean_nyc"

NYC_DAILY_CASUALTIES_SQL = f"""{_WITH_CLEAN}
SELECT crash_date, count(*) AS crashes,
  coalesce(sum(Total_injuries), 0) AS injuries, coalesce(sum(Total_fatalities), 0) AS fatalities
FROM clean_nyc WHERE crash_date IS NOT NULL GROUP BY crash_date"""

NYC_CRASHES_BY_BOROUGH_SQL = f"""{_WITH_CLEAN},
counts AS (SELECT borough, count(*) AS n FROM clean_nyc WHERE borough <> '-' GROUP BY borough)
SELECT borough, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER () AS pct FROM counts"""

_STREET_RANKING = """ranked AS (
  SELECT on_street_name, n, CAST(row_number() OVER (ORDER BY n DESC, on_street_name) AS INTEGER) AS position
  FROM counts
)"""

NYC_TOP_STREETS_SQL = f"""{_WITH_CLEAN},
counts AS (SELECT on_street_name, count(*) AS n FROM clean_nyc GROUP BY on_street_name),
{_STREET_RANKING}
SELECT on_street_name, n, position FROM ranked WHERE position BETWEEN 2 AND 11"""

NYC_TOP_STREETS_KNOWN_SQL = f"""{_WITH_CLEAN},
counts AS (SELECT on_street_name, count(*) AS n FROM clean_nyc WHERE on_street_name <> '-' GROUP BY on_street_name),
{_STREET_RANKING}
SELECT on_street_name, n, position FROM ranked WHERE position <= 10"""

NYC_TOP_STREETS_BY_BOROUGH_SQL = f"""{_WITH_CLEAN},
counts AS (
  SELECT borough, on_street_name, count(*) AS n FROM clean_nyc
  WHERE borough <> '-' AND on_street_name <> '-' GROUP BY borough, on_street_name
),
ranked AS (
  SELECT borough, on_street_name, n,
    row_number() OVER (PARTITION BY borough ORDER BY n DESC, on_street_name) AS position
  FROM counts
)
SELECT borough, position, on_street_name, n FROM ranked WHERE position <= 5"""

NYC_CRASHES_BY_FACTOR_SQL = f"""{_WITH_CLEAN},
counts AS (SELECT contributing_factor_vehicle_1, count(*) AS n FROM clean_nyc GROUP BY contributing_factor_vehicle_1)
SELECT contributing_factor_vehicle_1, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER () AS pct FROM counts"""

_DECIMAL_TEXT = "'-?[0-9]+(\\.[0-9]+)?'"

NYC_HOTSPOT_CELLS_SQL = f"""WITH located AS (
  SELECT CAST(trim(latitude) AS DECIMAL(38, 12)) AS lat, CAST(trim(longitude) AS DECIMAL(38, 12)) AS lon
  FROM nyc_crashes
  WHERE regexp_full_match(trim(latitude), {_DECIMAL_TEXT}) AND regexp_full_match(trim(longitude), {_DECIMAL_TEXT})
),
cells AS (
  SELECT CAST(floor(lat * 100) AS INTEGER) AS lat_cell, CAST(floor(lon * 100) AS INTEGER) AS lon_cell, count(*) AS n
  FROM located WHERE NOT (lat = 0 AND lon = 0) GROUP BY 1, 2
),
ranked AS (
  SELECT lat_cell, lon_cell, n, row_number() OVER (ORDER BY n DESC, lat_cell, lon_cell) AS position FROM cells
)
SELECT lat_cell, lon_cell, n, position FROM ranked WHERE position <= 20"""

NYC_TOTALS_PERSONS_ONLY_SQL = f"""SELECT
  {_duckdb_digits('collision_id', 'BIGINT')} AS collision_id,
  {_duckdb_digits('number_of_persons_injured', 'INTEGER')} AS Total_injuries,
  {_duckdb_digits('number_of_persons_killed', 'INTEGER')} AS Total_fatalities
FROM nyc_crashes"""

# National reports.
SRB_CRASHES_BY_SEVERITY_SQL = f"""{_WITH_CLEAN},
counts AS (SELECT damage, count(*) AS n FROM clean_srb GROUP BY damage)
SELECT damage, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER () AS pct FROM counts QUALIFY damage IS NOT NULL"""

SRB_CRASHES_BY_INVOLVEMENT_SQL = f"""{_WITH_CLEAN},
counts AS (SELECT broj_vozila, count(*) AS n FROM clean_srb GROUP BY broj_vozila)
SELECT broj_vozila, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER () AS pct FROM counts QUALIFY broj_vozila IS NOT NULL"""

SRB_DISTINCT_VALUES_SQL = "SELECT DISTINCT _c7 AS broj_vozila FROM srb_crashes"

SRB_SEVERITY_BY_INVOLVEMENT_SQL = f"""{_WITH_CLEAN},
counts AS (
  SELECT broj_vozila, damage, count(*) AS n FROM clean_srb
  WHERE broj_vozila IS NOT NULL AND damage IS NOT NULL GROUP BY broj_vozila, damage
)
SELECT broj_vozila, damage, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER (PARTITION BY broj_vozila) AS pct_of_kind
FROM counts"""

SRB_TOP_MUNICIPALITIES_SQL = f"""{_WITH_CLEAN},
counts AS (
  SELECT policijska_uprava, opstina, count(*) AS n FROM clean_srb
  WHERE opstina IS NOT NULL GROUP BY policijska_uprava, opstina
),
ranked AS (
  SELECT row_number() OVER (ORDER BY n DESC, policijska_uprava, opstina) AS position, policijska_uprava, opstina, n
  FROM counts
)
SELECT position, policijska_uprava, opstina, n FROM ranked WHERE position <= 10"""

# Hypothesis checks.
_REGIONS = "regions AS (SELECT * FROM (VALUES ('nyc'), ('srb')) AS r(region))"


def _month_lift(table: str, month: int) -> str:
    return f"""{_WITH_CLEAN},
c AS (SELECT count(*) FILTER (WHERE month(crash_date) = {month}) AS n_month, count(crash_date) AS n_dated FROM {table})
SELECT n_month, n_dated,
  CASE WHEN n_dated > 0 THEN CAST(12 * n_month AS DOUBLE) / n_dated END AS lift,
  CASE WHEN n_dated > 0 THEN CAST(12 * n_month AS DOUBLE) / n_dated > 1 END AS holds
FROM c"""


CHECK_JULY_LIFT_NYC_SQL = _month_lift("clean_nyc", 7)
CHECK_DECEMBER_LIFT_SRB_SQL = _month_lift("clean_srb", 12)

CHECK_WEEKDAY_RATIO_SQL = f"""{_WITH_CLEAN},
{_STACKED},
{_REGIONS},
c AS (
  SELECT r.region,
    count(s.crash_date) FILTER (WHERE isodow(s.crash_date) <= 5) AS n_a,
    count(s.crash_date) FILTER (WHERE isodow(s.crash_date) >= 6) AS n_b
  FROM regions r LEFT JOIN stacked s USING (region) GROUP BY r.region
)
SELECT region, n_a, n_b,
  CASE WHEN n_b > 0 THEN CAST(n_a AS DOUBLE) / n_b END AS ratio,
  CASE WHEN n_b > 0 THEN CAST(n_a AS DOUBLE) / n_b > 1 END AS holds
FROM c"""


def _tied(counts_sql: str, key_text: str, expected: str, rank_order: str, k: int, by_region: bool) -> str:
    """Keys with rank <= k as sorted text plus whether all lie in ``expected``."""
    part = "PARTITION BY region" if by_region else ""
    group = "GROUP BY region" if by_region else ""
    select_region = "region, " if by_region else ""
    inner = f"""ranked AS (
  SELECT *, rank() OVER ({part} ORDER BY n {rank_order}) AS rk FROM ({counts_sql})
),
tops AS (
  SELECT {select_region}string_agg({key_text}, ',' ORDER BY k) AS observed, bool_and(k IN ({expected})) AS holds
  FROM ranked WHERE rk <= {k} {group}
)"""
    if by_region:
        return inner + f""",
{_REGIONS}
SELECT r.region, t.observed, t.holds FROM regions r LEFT JOIN tops t USING (region)"""
    return inner + """,
one AS (SELECT 1 AS x)
SELECT t.observed, t.holds FROM one LEFT JOIN tops t ON true"""


CHECK_TOP_FACTOR_SQL = f"""{_WITH_CLEAN},
""" + _tied(
    "SELECT contributing_factor_vehicle_1 AS k, count(*) AS n FROM clean_nyc GROUP BY 1",
    "k", "'Alcohol Involvement', 'Drugs (illegal)'", "DESC", 1, False,
)

CHECK_PEAK_HOUR_SQL = f"""{_WITH_CLEAN},
{_STACKED},
""" + _tied(
    "SELECT region, hour AS k, count(*) AS n FROM stacked WHERE hour IS NOT NULL GROUP BY 1, 2",
    "CAST(k AS VARCHAR)", "20, 21, 22, 23", "DESC", 1, True,
)

CHECK_TOP_DAYS_SQL = f"""{_WITH_CLEAN},
{_STACKED},
""" + _tied(
    "SELECT region, dayname(crash_date) AS k, count(*) AS n FROM stacked WHERE crash_date IS NOT NULL GROUP BY 1, 2",
    "k", "'Saturday', 'Sunday'", "DESC", 2, True,
)

CHECK_INJURY_RATIO_SQL = f"""{_WITH_CLEAN},
c AS (
  SELECT count(*) FILTER (WHERE damage = 'Sa povređenim') AS n_a,
    count(*) FILTER (WHERE damage = 'Samo materijalna šteta') AS n_b
  FROM clean_srb
)
SELECT n_a, n_b,
  CASE WHEN n_b > 0 THEN CAST(n_a AS DOUBLE) / n_b END AS ratio,
  CASE WHEN n_b > 0 THEN CAST(n_a AS DOUBLE) / n_b >= 2 END AS holds
FROM c"""

_INVOLVEMENT_COUNTS = "SELECT broj_vozila AS k, count(*) AS n FROM clean_srb WHERE broj_vozila IS NOT NULL GROUP BY 1"

CHECK_INVOLVEMENT_EXTREMES_SQL = f"""{_WITH_CLEAN},
top AS (
WITH {_tied(_INVOLVEMENT_COUNTS, "k", "'Najmanje dva vozila'", "DESC", 1, False)}
),
bottom AS (
WITH {_tied(_INVOLVEMENT_COUNTS, "k", "'Parkirano vozilo'", "ASC", 1, False)}
)
SELECT 'top' AS "end", observed, holds FROM top
UNION ALL
SELECT 'bottom' AS "end", observed, holds FROM bottom"""


def _figure(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN printf('%.4f', round({x}, 4)) END"


HYPOTHESIS_REPORT_SQL = f"""WITH
h1 AS ({CHECK_JULY_LIFT_NYC_SQL}),
h2 AS ({CHECK_DECEMBER_LIFT_SRB_SQL}),
h3 AS ({CHECK_WEEKDAY_RATIO_SQL}),
h4 AS ({CHECK_TOP_FACTOR_SQL}),
h5 AS ({CHECK_PEAK_HOUR_SQL}),
h6 AS ({CHECK_TOP_DAYS_SQL}),
h7 AS ({CHECK_INJURY_RATIO_SQL}),
h8 AS ({CHECK_INVOLVEMENT_EXTREMES_SQL})
SELECT 'H1' AS hypothesis, 'nyc' AS region, {_figure('lift')} AS observed, holds FROM h1
UNION ALL SELECT 'H2', 'srb', {_figure('lift')}, holds FROM h2
UNION ALL SELECT 'H3', region, {_figure('ratio')}, holds FROM h3
UNION ALL SELECT 'H4', 'nyc', observed, holds FROM h4
UNION ALL SELECT 'H5', region, observed, holds FROM h5
UNION ALL SELECT 'H6', region, observed, holds FROM h6
UNION ALL SELECT 'H7', 'srb', {_figure('ratio')}, holds FROM h7
UNION ALL SELECT 'H8', 'srb',
  (SELECT observed FROM h8 WHERE "end" = 'top') || ';' || (SELECT observed FROM h8 WHERE "end" = 'bottom'),
  CASE WHEN (SELECT holds FROM h8 WHERE "end" = 'top') IS NOT NULL AND (SELECT holds FROM h8 WHERE "end" = 'bottom') IS NOT NULL
    THEN (SELECT holds FROM h8 WHERE "end" = 'top') AND (SELECT holds FROM h8 WHERE "end" = 'bottom') END"""

# Quality reports.
_NYC_BAD = [
    ("crash_date", f"({_NYC_DATE_SQL}) IS NULL"),
    ("crash_time", f"NOT regexp_full_match({_NYC_TIME_SQL}, {_HH_MM})"),
    ("latitude", f"NOT regexp_full_match(trim(latitude), {_DECIMAL_TEXT})"),
    ("longitude", f"NOT regexp_full_match(trim(longitude), {_DECIMAL_TEXT})"),
] + [(c, f"({_duckdb_digits(c, 'INTEGER')}) IS NULL") for c in NYC_COUNT_COLUMNS] + [
    ("collision_id", f"({_duckdb_digits('collision_id', 'BIGINT')}) IS NULL"),
]

QUARANTINE_NYC_BAD_ROWS_SQL = "SELECT collision_id, bad_columns FROM (SELECT collision_id, list_filter([" + ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND {cond} THEN '{c}' END" for c, cond in _NYC_BAD
) + "], lambda x: x IS NOT NULL) AS bad_columns FROM nyc_crashes) WHERE len(bad_columns) > 0"

_SRB_BAD = [
    ("_c0", f"({_duckdb_digits('_c0', 'BIGINT')}) IS NULL"),
    ("_c3", f"({_SRB_TS_SQL}) IS NULL"),
    ("_c4", f"NOT regexp_full_match(trim(_c4), {_DECIMAL_TEXT})"),
    ("_c5", f"NOT regexp_full_match(trim(_c5), {_DECIMAL_TEXT})"),
]

QUARANTINE_SRB_BAD_ROWS_SQL = "SELECT id, bad_columns FROM (SELECT _c0 AS id, list_filter([" + ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND {cond} THEN '{c}' END" for c, cond in _SRB_BAD
) + "], lambda x: x IS NOT NULL) AS bad_columns FROM srb_crashes) WHERE len(bad_columns) > 0"

CLEANING_AUDIT_SQL = f"""{_WITH_CLEAN}
SELECT 'nyc' AS region, (SELECT count(*) FROM nyc_crashes) AS rows_in, count(*) AS rows_out,
  count(*) FILTER (WHERE crash_date IS NULL) AS null_dates,
  count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_coordinates
FROM clean_nyc
UNION ALL
SELECT 'srb', (SELECT count(*) FROM srb_crashes), count(*),
  count(*) FILTER (WHERE crash_date IS NULL),
  count(*) FILTER (WHERE timestamp IS NULL),
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL)
FROM clean_srb"""

REPEATED_CRASH_IDS_SQL = f"""WITH
nyc AS (
  SELECT collision_id AS crash_id, count(*) AS c FROM nyc_crashes WHERE collision_id IS NOT NULL
  GROUP BY {", ".join(NYC_RAW_COLUMNS)}
),
srb AS (
  SELECT _c0 AS crash_id, count(*) AS c FROM srb_crashes WHERE _c0 IS NOT NULL
  GROUP BY _c0, _c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8
)
SELECT 'nyc' AS region, crash_id, sum(c) AS copies, count(*) AS versions FROM nyc GROUP BY crash_id HAVING sum(c) > 1
UNION ALL
SELECT 'srb', crash_id, sum(c), count(*) FROM srb GROUP BY crash_id HAVING sum(c) > 1"""

# Further reports.
NYC_VEHICLE_TYPES_SQL = f"""{_WITH_CLEAN},
counts AS (
  SELECT upper(trim(regexp_replace(vehicle_type_code_1, '[\\s\\x1c-\\x1f]+', ' ', 'g'))) AS vehicle_type, count(*) AS n
  FROM clean_nyc GROUP BY 1
)
SELECT vehicle_type, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER () AS pct FROM counts"""

NYC_CASUALTIES_BY_BOROUGH_SQL = f"""{_WITH_CLEAN}
SELECT borough, count(*) AS crashes, coalesce(sum(Total_injuries), 0) AS injuries,
  coalesce(sum(Total_fatalities), 0) AS fatalities
FROM clean_nyc GROUP BY borough"""

SRB_CRASHES_BY_DIRECTORATE_SQL = f"""{_WITH_CLEAN},
counts AS (SELECT policijska_uprava, count(*) AS n FROM clean_srb GROUP BY policijska_uprava)
SELECT policijska_uprava, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER () AS pct FROM counts
QUALIFY policijska_uprava IS NOT NULL"""
