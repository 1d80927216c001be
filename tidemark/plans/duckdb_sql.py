"""The same queries written as plain DuckDB SQL, to check the Spark jobs against.

Each constant is one query over the input tables registered as views under their names
(``feed_events``, ``archive_files``, ``archive_lines``, ``weight_sets``). The SQL states
the rules directly (filters, collapse, monthly index, views) without sharing any code
with the Spark jobs, so agreement between the two is evidence for both. ``QUERIES`` maps
each job name to its SQL.
"""

from __future__ import annotations

from tidemark.spec import (BAND_LABELS, COUNTERPART_COUNTRIES, HOSTILE_ROOT_CODES,
                           ROOT_CODE_LABELS, SEVERITY_BY_ROOT_CODE, WATCHED_PLACE_KEYWORDS)

FEED_COLUMNS = ("file_date, line_no, event_id, sqldate, a1_country, a2_country, event_code, "
                "root_code, goldstein, num_mentions, action_geo, action_lat, action_long, "
                "source_url")
KEY = "sqldate, a1_country, a2_country, event_code, action_geo"
CODES = HOSTILE_ROOT_CODES


def _list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _num(x: str) -> str:
    """Finite value of a decimal text, else NULL."""
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _date(x: str) -> str:
    """Calendar date written as exactly eight digits yyyyMMdd, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)")


def _severity(severity=SEVERITY_BY_ROOT_CODE) -> str:
    whens = " ".join(f"WHEN '{c}' THEN {w}" for c, w in severity)
    return f"(CASE root_code {whens} ELSE 1.0 END)"


CODES_WHERE = f"root_code IN {_list(CODES)}"


def _dyad_where(counterparts=COUNTERPART_COUNTRIES) -> str:
    cp = _list(counterparts)
    return (f"(a1_country = 'CHN' OR a2_country = 'CHN') "
            f"AND (a1_country IN {cp} OR a2_country IN {cp})")


KEYWORDS_WHERE = "(" + " OR ".join(
    f"contains(lower(coalesce(action_geo, '') || ' ' || coalesce(source_url, '')), '{k}')"
    for k in WATCHED_PLACE_KEYWORDS) + ")"


def _lateness_where(days: int = 60) -> str:
    return f"date_diff('day', {_date('sqldate')}, file_date) BETWEEN 0 AND {days}"


def relevant_where(days: int = 60, counterparts=COUNTERPART_COUNTRIES) -> str:
    return (f"{CODES_WHERE} AND {_dyad_where(counterparts)} AND {KEYWORDS_WHERE} "
            f"AND {_lateness_where(days)}")


def _first(col: str) -> str:
    return (f"arg_min({col}, struct_pack(d := file_date, n := line_no)) "
            f"FILTER (WHERE {col} IS NOT NULL) AS {col}")


def collapsed_events_from(source: str, by: str = "") -> str:
    """Collapsed events of relevant rows held in ``source``, separately for each value of ``by``."""
    return f"""
      SELECT {by}{KEY},
        {_first('root_code')},
        avg(g) AS goldstein,
        sum(m) AS num_mentions,
        {_first('action_lat')}, {_first('action_long')}, {_first('source_url')},
        min(file_date) AS file_date
      FROM (SELECT *, {_num('goldstein')} AS g,
                   coalesce({_num('num_mentions')}, 1.0) AS m FROM {source})
      GROUP BY {by}{KEY}"""


def _keys_eq(by, a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in by) or "TRUE"


def _index_ctes(by=(), severity=SEVERITY_BY_ROOT_CODE, days: int = 60,
                counterparts=COUNTERPART_COUNTRIES, volume_source: str = "feed_events",
                events_source: str | None = None) -> str:
    """CTEs ending in ``idx``, the monthly index per series key ``by``."""
    bys = "".join(f"{k}, " for k in by)
    s_bys = "".join(f"s.{k}, " for k in by)
    codes_agg = ", ".join(f"count(*) FILTER (WHERE root_code = '{c}') AS code_{c}" for c in CODES)
    codes_fill = ", ".join(f"coalesce(m.code_{c}, 0) AS code_{c}" for c in CODES)
    part = f"PARTITION BY {', '.join(by)}" if by else ""
    events = events_source or f"""(
      {collapsed_events_from(f"(SELECT * FROM feed_events WHERE {relevant_where(days, counterparts)})")})"""
    return f"""
    collapsed AS (SELECT * FROM {events}),
    scored AS (
      SELECT *, {_severity(severity)} AS severity, {_date('sqldate')} AS event_date
      FROM collapsed
      WHERE {_date('sqldate')} IS NOT NULL AND goldstein IS NOT NULL),
    monthly AS (
      SELECT {bys}CAST(date_trunc('month', event_date) AS DATE) AS date,
        count(*) AS conflict_events, sum(severity) AS weighted_events,
        avg(goldstein) AS avg_goldstein, sum(num_mentions) AS total_mentions, {codes_agg}
      FROM scored GROUP BY ALL),
    bounds AS (SELECT {bys}min(date) AS lo, max(date) AS hi FROM monthly GROUP BY ALL),
    span AS (
      SELECT {bys}CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                              INTERVAL 1 MONTH)) AS DATE) AS date
      FROM bounds),
    filled AS (
      SELECT {s_bys}s.date, coalesce(m.conflict_events, 0) AS conflict_events,
        coalesce(m.weighted_events, 0.0) AS weighted_events, m.avg_goldstein,
        coalesce(m.total_mentions, 0.0) AS total_mentions, {codes_fill}
      FROM span s LEFT JOIN monthly m ON s.date = m.date AND {_keys_eq(by, 's', 'm')}),
    vol AS (SELECT file_date AS date, count(*) AS total_events FROM {volume_source}
            GROUP BY file_date),
    pvol AS (SELECT CAST(date_trunc('month', date) AS DATE) AS date,
                    CAST(sum(total_events) AS BIGINT) AS feed_total FROM vol GROUP BY 1),
    att AS (SELECT f.*, v.feed_total FROM filled f JOIN pvol v ON f.date = v.date
            WHERE v.feed_total > 0),
    rates AS (
      SELECT *, CAST(conflict_events AS DOUBLE) / feed_total * 100000 AS events_per_100k,
        weighted_events / feed_total * 100000 AS weighted_per_100k,
        0.0 - avg_goldstein AS goldstein_inv
      FROM att),
    base AS (
      SELECT {bys}
        coalesce(nullif(avg(events_per_100k) FILTER (WHERE year(date) = 2019), 0),
                 nullif(avg(events_per_100k), 0)) AS bc,
        coalesce(nullif(avg(weighted_per_100k) FILTER (WHERE year(date) = 2019), 0),
                 nullif(avg(weighted_per_100k), 0)) AS bw,
        coalesce(nullif(avg(goldstein_inv) FILTER (WHERE year(date) = 2019), 0),
                 nullif(avg(goldstein_inv), 0)) AS bg
      FROM rates GROUP BY ALL),
    comp AS (
      SELECT r.*, r.events_per_100k / b.bc * 100 AS idx_count,
        r.weighted_per_100k / b.bw * 100 AS idx_weighted,
        r.goldstein_inv / b.bg * 100 AS idx_goldstein
      FROM rates r JOIN base b ON {_keys_eq(by, 'r', 'b')}),
    valued AS (
      SELECT *, 0.5 * idx_weighted + 0.3 * idx_count + 0.2 * idx_goldstein AS index_value
      FROM comp),
    smoothed AS (
      SELECT *, avg(index_value) OVER ({part} ORDER BY date
                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS index_smooth
      FROM valued),
    thr AS (SELECT {bys}quantile_cont(index_value, 0.25) AS p25,
                   quantile_cont(index_value, 0.75) AS p75,
                   quantile_cont(index_value, 0.9) AS p90 FROM valued GROUP BY ALL),
    idx AS (
      SELECT v.*, {_band('v.index_value')} AS category
      FROM smoothed v JOIN thr t ON {_keys_eq(by, 'v', 't')})"""


def _band(v: str, t: str = "t") -> str:
    low, med, high, severe = BAND_LABELS
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} < {t}.p25 THEN '{low}' "
            f"WHEN {v} < {t}.p75 THEN '{med}' WHEN {v} < {t}.p90 THEN '{high}' ELSE '{severe}' END")


def _index_select(by=()) -> str:
    bys = "".join(f"{k}, " for k in by)
    codes = ", ".join(f"code_{c}" for c in CODES)
    return (f"SELECT {bys}date, conflict_events, weighted_events, avg_goldstein, total_mentions, "
            f"feed_total, events_per_100k, weighted_per_100k, goldstein_inv, idx_count, "
            f"idx_weighted, idx_goldstein, index_value, index_smooth, category, {codes} FROM idx")


def _reweighted_ctes(ws: str, wc: str, wg: str, by=()) -> str:
    """CTEs ending in ``rw``: the index recomputed for (already normalised) weights."""
    part = f"PARTITION BY {', '.join(by)}" if by else ""
    bys = "".join(f"{k}, " for k in by)
    return f"""{_index_ctes()},
    rv AS (SELECT * EXCLUDE (index_value, index_smooth, category),
                  {ws} * idx_weighted + {wc} * idx_count + {wg} * idx_goldstein AS index_value
           FROM idx),
    rs AS (SELECT *, avg(index_value) OVER ({part} ORDER BY date
                                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS index_smooth
           FROM rv),
    rt AS (SELECT {bys}quantile_cont(index_value, 0.25) AS p25,
                  quantile_cont(index_value, 0.75) AS p75,
                  quantile_cont(index_value, 0.9) AS p90 FROM rv GROUP BY ALL),
    rw AS (SELECT v.*, {_band('v.index_value', 't')} AS category
           FROM rs v JOIN rt t ON {_keys_eq(by, 'v', 't')})"""


def _headline_select(source: str, start: str, end: str, by=()) -> str:
    """Headline columns per series of ``source`` (an index CTE) for a date range."""
    bys = "".join(f"{k}, " for k in by)
    part = f"PARTITION BY {', '.join(by)}" if by else ""
    l_bys = "".join(f"l.{k}, " for k in by)
    return f"""
    r AS (SELECT *, lag(index_smooth) OVER ({part} ORDER BY date) AS prev_s,
                 row_number() OVER ({part} ORDER BY date) AS rn,
                 row_number() OVER ({part} ORDER BY date DESC) AS back
          FROM {source} WHERE date BETWEEN DATE '{start}' AND DATE '{end}'),
    l AS (SELECT * FROM r WHERE back = 1),
    pk AS (SELECT {bys}index_value AS peak_value, date AS peak_date FROM (
             SELECT *, row_number() OVER ({part} ORDER BY index_value DESC, date) AS o
             FROM {source} WHERE index_value IS NOT NULL) WHERE o = 1),
    ex AS (SELECT {bys}min(date) AS first_date, max(date) AS last_date, count(*) AS months,
                  quantile_cont(index_value, 0.25) AS p25, quantile_cont(index_value, 0.75) AS p75,
                  quantile_cont(index_value, 0.9) AS p90 FROM {source} GROUP BY ALL)
    SELECT {l_bys}l.date AS latest_date, l.index_smooth AS latest_smooth,
           CASE WHEN l.rn = 1 THEN 0.0 ELSE l.index_smooth - l.prev_s END AS change,
           l.category AS latest_band, l.conflict_events AS latest_events,
           pk.peak_value, pk.peak_date, ex.first_date, ex.last_date, ex.months,
           ex.p25, ex.p75, ex.p90
    FROM l LEFT JOIN pk ON {_keys_eq(by, 'l', 'pk')} JOIN ex ON {_keys_eq(by, 'l', 'ex')}"""


# --------------------------------------------------------------------------- feed rows

FILTER_CODES_SQL = f"SELECT {FEED_COLUMNS} FROM feed_events WHERE {CODES_WHERE}"
FILTER_DYAD_SQL = f"SELECT {FEED_COLUMNS} FROM feed_events WHERE {_dyad_where()}"
FILTER_KEYWORDS_SQL = f"SELECT {FEED_COLUMNS} FROM feed_events WHERE {KEYWORDS_WHERE}"
FILTER_LATENESS_SQL = f"SELECT {FEED_COLUMNS} FROM feed_events WHERE {_lateness_where()}"
RELEVANT_ROWS_SQL = f"SELECT {FEED_COLUMNS} FROM feed_events WHERE {relevant_where()}"

FILTER_FUNNEL_SQL = f"""
SELECT file_date, count(*) AS all_rows,
  count(*) FILTER (WHERE {CODES_WHERE}) AS after_codes,
  count(*) FILTER (WHERE {CODES_WHERE} AND {_dyad_where()}) AS after_dyad,
  count(*) FILTER (WHERE {CODES_WHERE} AND {_dyad_where()} AND {KEYWORDS_WHERE}) AS after_keywords,
  count(*) FILTER (WHERE {relevant_where()}) AS after_lateness
FROM feed_events GROUP BY file_date"""

_LAG = f"date_diff('day', {_date('sqldate')}, file_date)"
LATENESS_PROFILE_SQL = f"""
SELECT CAST(date_trunc('month', file_date) AS DATE) AS month, count(*) AS reports,
  count(*) FILTER (WHERE {_LAG} = 0) AS same_day,
  count(*) FILTER (WHERE {_LAG} BETWEEN 1 AND 2) AS days_1_2,
  count(*) FILTER (WHERE {_LAG} BETWEEN 3 AND 7) AS days_3_7,
  count(*) FILTER (WHERE {_LAG} BETWEEN 8 AND 30) AS days_8_30,
  count(*) FILTER (WHERE {_LAG} BETWEEN 31 AND 60) AS days_31_60,
  count(*) FILTER (WHERE {_LAG} > 60) AS older,
  count(*) FILTER (WHERE {_LAG} IS NULL OR {_LAG} < 0) AS future_or_invalid
FROM feed_events WHERE {CODES_WHERE} AND {_dyad_where()} AND {KEYWORDS_WHERE}
GROUP BY 1"""

COERCED_MEASURES_SQL = f"""
SELECT file_date, line_no, {_num('goldstein')} AS goldstein,
       coalesce({_num('num_mentions')}, 1.0) AS num_mentions FROM feed_events"""

COLLAPSED_EVENTS_SQL = collapsed_events_from(f"(SELECT * FROM feed_events WHERE {relevant_where()})")

SCORED_EVENTS_SQL = f"""
WITH c AS ({COLLAPSED_EVENTS_SQL})
SELECT * FROM c WHERE {_date('sqldate')} IS NOT NULL AND goldstein IS NOT NULL"""

SEVERITY_WEIGHTED_EVENTS_SQL = f"""
WITH c AS ({COLLAPSED_EVENTS_SQL})
SELECT {KEY}, root_code, {_severity()} AS severity FROM c"""

# --------------------------------------------------------------------------- volume and months

DAILY_VOLUME_SQL = """
SELECT file_date AS date, count(*) AS total_events, 'ok' AS status
FROM feed_events GROUP BY file_date"""

MONTHLY_VOLUME_SQL = """
SELECT CAST(date_trunc('month', file_date) AS DATE) AS date, count(*) AS feed_total
FROM feed_events GROUP BY 1"""

MONTHLY_EVENT_TOTALS_SQL = f"""WITH {_index_ctes()}
SELECT date, conflict_events, weighted_events, avg_goldstein, total_mentions FROM filled"""

MONTHS_WITH_VOLUME_SQL = f"""WITH {_index_ctes()}
SELECT date, conflict_events, weighted_events, avg_goldstein, total_mentions, feed_total FROM att"""

RATES_PER_VOLUME_SQL = f"""WITH {_index_ctes()}
SELECT date, events_per_100k, weighted_per_100k FROM rates"""

INVERTED_SCORE_SQL = f"WITH {_index_ctes()} SELECT date, goldstein_inv FROM rates"

BASE_LEVELS_SQL = f"""WITH {_index_ctes()}
SELECT bc AS base_count, bw AS base_weighted, bg AS base_goldstein FROM base"""

REBASED_COMPONENTS_SQL = f"""WITH {_index_ctes()}
SELECT date, idx_count, idx_weighted, idx_goldstein FROM comp"""

COMPOSITE_INDEX_SQL = f"WITH {_index_ctes()} SELECT date, index_value FROM valued"

SMOOTHED_INDEX_SQL = f"WITH {_index_ctes()} SELECT date, index_smooth FROM smoothed"

BAND_THRESHOLDS_SQL = f"WITH {_index_ctes()} SELECT p25, p75, p90 FROM thr"

BANDED_INDEX_SQL = f"WITH {_index_ctes()} SELECT date, index_value, category FROM idx"

MONTHLY_CODE_COUNTS_SQL = f"""WITH {_index_ctes()}
SELECT date, {", ".join(f"code_{c}" for c in CODES)} FROM monthly"""

ATTACHED_CODE_COUNTS_SQL = f"""WITH {_index_ctes()}
SELECT date, {", ".join(f"code_{c}" for c in CODES)} FROM att"""

MONTHLY_INDEX_SQL = f"WITH {_index_ctes()} {_index_select()}"

RESTATED_SEVERITY_INDEX_SQL = "WITH " + _index_ctes(severity=(
    ("13", 1.0), ("14", 1.0), ("15", 1.0), ("16", 2.0), ("17", 2.0), ("18", 4.0), ("19", 8.0))
) + " " + _index_select()

REFILTERED_INDEX_SQL = "WITH " + _index_ctes(
    days=30, counterparts=COUNTERPART_COUNTRIES + ("KOR",)) + " " + _index_select()

DYAD_INDEX_SQL = "WITH " + _index_ctes(by=("a1_country", "a2_country")) + " " + _index_select(
    ("a1_country", "a2_country"))

PLACE_INDEX_SQL = "WITH " + _index_ctes(by=("action_geo",)) + " " + _index_select(("action_geo",))
ROOT_CODE_INDEX_SQL = "WITH " + _index_ctes(by=("root_code",)) + " " + _index_select(("root_code",))

WITHDRAWN_DAYS_SQL = f"""WITH rel AS (
  SELECT *, file_date BETWEEN DATE '2020-03-01' AND DATE '2020-03-31' AS bad
  FROM feed_events WHERE {relevant_where()}),
touched AS (SELECT DISTINCT {KEY} FROM rel WHERE bad),
rest AS ({collapsed_events_from('(SELECT * FROM rel WHERE NOT bad)')})
SELECT {', '.join(f't.{k}' for k in KEY.split(', '))},
  CASE WHEN r.file_date IS NULL THEN 'removed' ELSE 'kept' END AS change,
  r.goldstein, r.num_mentions, r.root_code, r.source_url, r.file_date
FROM touched t LEFT JOIN rest r ON {_keys_eq(KEY.split(', '), 't', 'r')}"""

# Every archive day that touches a month collapses all of the month's reports up to that day.
MONTH_REVISIONS_SQL = f"""WITH rel AS (
  SELECT *, CAST(date_trunc('month', {_date('sqldate')}) AS DATE) AS date
  FROM feed_events WHERE {relevant_where()}),
touched AS (SELECT DISTINCT file_date AS day, date FROM rel),
known AS (SELECT t.day, r.* FROM touched t JOIN rel r ON r.date = t.date AND r.file_date <= t.day),
collapsed AS ({collapsed_events_from('known', 'day, date, ')}),
totals AS (
  SELECT day AS file_date, date, count(*) FILTER (WHERE goldstein IS NOT NULL) AS conflict_events,
    coalesce(sum({_severity()}) FILTER (WHERE goldstein IS NOT NULL), 0.0) AS weighted_events,
    avg(goldstein) AS avg_goldstein,
    coalesce(sum(num_mentions) FILTER (WHERE goldstein IS NOT NULL), 0.0) AS total_mentions
  FROM (SELECT * FROM collapsed) GROUP BY ALL)
SELECT file_date, date, conflict_events - coalesce(lag(conflict_events) OVER (
    PARTITION BY date ORDER BY file_date), 0) AS new_events,
  conflict_events, weighted_events, avg_goldstein, total_mentions FROM totals"""

# Every vintage and every left-out outlet collapses its own copy of the rows.
INDEX_VINTAGES_SQL = f"""WITH vintages AS (
  SELECT DISTINCT last_day(file_date) AS vintage FROM feed_events),
known AS (SELECT v.vintage, f.* FROM vintages v
          JOIN (SELECT * FROM feed_events WHERE {relevant_where()}) f ON f.file_date <= v.vintage),
{_index_ctes(by=("vintage",), events_source=f"({collapsed_events_from('known', 'vintage, ')})")}
SELECT vintage, date, conflict_events, feed_total, index_value, index_smooth, category FROM idx"""

INDEX_WITHOUT_OUTLET_SQL = f"""WITH heard AS (
  SELECT *, nullif(lower(regexp_extract(source_url, '://([^/?#]*)', 1)), '') AS host
  FROM feed_events WHERE {relevant_where()}),
outlets AS (SELECT DISTINCT host AS outlet FROM heard WHERE host IS NOT NULL),
others AS (SELECT o.outlet, h.* FROM outlets o JOIN heard h ON h.host IS DISTINCT FROM o.outlet),
{_index_ctes(by=("outlet",), events_source=f"({collapsed_events_from('others', 'outlet, ')})")}
SELECT outlet, date, conflict_events, index_value, category FROM idx"""

# --------------------------------------------------------------------------- index views

INDEX_IN_RANGE_SQL = f"""WITH {_index_ctes()}
SELECT date, index_value, index_smooth, category FROM idx
WHERE date BETWEEN DATE '2019-06-15' AND DATE '2020-06-30'"""

COMPONENTS_SMOOTHED_IN_RANGE_SQL = f"""WITH {_index_ctes()}
SELECT date,
  avg(idx_count) OVER w AS count_smooth, avg(idx_weighted) OVER w AS weighted_smooth,
  avg(idx_goldstein) OVER w AS goldstein_smooth
FROM idx WHERE date BETWEEN DATE '2020-01-01' AND DATE '2021-06-01'
WINDOW w AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

LATEST_CHANGE_SQL = f"""WITH {_index_ctes()},
r AS (SELECT *, lag(index_smooth) OVER (ORDER BY date) AS prev_s,
             row_number() OVER (ORDER BY date) AS rn
      FROM idx WHERE date BETWEEN DATE '2020-01-01' AND DATE '2021-06-01')
SELECT date AS latest_date, index_smooth AS latest_smooth,
       CASE WHEN rn = 1 THEN 0.0 ELSE index_smooth - prev_s END AS change
FROM r ORDER BY date DESC LIMIT 1"""

BAND_RUNS_SQL = f"""WITH {_index_ctes()},
r AS (SELECT date, category, lag(category) OVER (ORDER BY date) AS prev,
             row_number() OVER (ORDER BY date) AS rn,
             max(date) OVER () AS last_date
      FROM idx WHERE date BETWEEN DATE '2019-01-01' AND DATE '2021-06-01'),
s AS (SELECT * FROM r WHERE rn = 1 OR prev IS DISTINCT FROM category)
SELECT category, date AS start_date,
       coalesce(lead(date) OVER (ORDER BY date), last_date) AS end_date FROM s"""

SERIES_PEAK_SQL = f"""WITH {_index_ctes()}
SELECT index_value AS peak_value, date AS peak_date FROM idx
WHERE index_value IS NOT NULL ORDER BY index_value DESC, date LIMIT 1"""

SERIES_EXTENT_SQL = f"""WITH {_index_ctes()}
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS months FROM idx"""

STALENESS_SQL = f"""WITH {_index_ctes()}
SELECT max(date) AS last_date,
       CAST(date_diff('day', max(date), DATE '2021-07-17') AS INTEGER) AS age_days,
       date_diff('day', max(date), DATE '2021-07-17') > 45 AS stale FROM idx"""

DETAIL_TABLE_SQL = f"""WITH {_index_ctes()}
SELECT date, conflict_events, weighted_events, avg_goldstein, events_per_100k, index_value,
       index_smooth, category FROM idx ORDER BY date DESC"""

LATEST_MONTH_SQL = f"WITH {_index_ctes()} {_index_select()} ORDER BY date DESC LIMIT 1"

HEADLINE_SQL = f"WITH {_index_ctes()}, " + _headline_select("idx", "2020-01-01", "2021-06-01")

DYAD_HEADLINE_SQL = ("WITH " + _index_ctes(by=("a1_country", "a2_country")) + ", "
                     + _headline_select("idx", "2020-01-01", "2021-06-01",
                                        ("a1_country", "a2_country")))

PLACE_HEADLINE_SQL = ("WITH " + _index_ctes(by=("action_geo",)) + ", "
                      + _headline_select("idx", "2020-01-01", "2021-06-01", ("action_geo",)))

ROOT_CODE_HEADLINE_SQL = ("WITH " + _index_ctes(by=("root_code",)) + ", "
                          + _headline_select("idx", "2020-01-01", "2021-06-01", ("root_code",)))

CODE_BREAKDOWN_SQL = f"""WITH {_index_ctes()},
r AS (SELECT * FROM idx WHERE date BETWEEN DATE '2020-01-01' AND DATE '2021-06-01')
""" + " UNION ALL ".join(
    f"SELECT date, '{c}' AS root_code, '{label}' AS label, code_{c} AS event_count FROM r"
    for c, label in ROOT_CODE_LABELS)

REWEIGHTED_INDEX_SQL = "WITH " + _reweighted_ctes(
    "(0.2 / (0.2 + 0.2 + 0.6))", "(0.2 / (0.2 + 0.2 + 0.6))", "(0.6 / (0.2 + 0.2 + 0.6))") + """
SELECT date, index_value, index_smooth, category FROM rw"""


def _scenario_ctes() -> str:
    return f"""{_index_ctes()},
    ws AS (SELECT set_id,
             CASE WHEN w_severity + w_count + w_goldstein > 0
                  THEN w_severity / (w_severity + w_count + w_goldstein) ELSE 0.0 END AS a,
             CASE WHEN w_severity + w_count + w_goldstein > 0
                  THEN w_count / (w_severity + w_count + w_goldstein) ELSE 0.0 END AS b,
             CASE WHEN w_severity + w_count + w_goldstein > 0
                  THEN w_goldstein / (w_severity + w_count + w_goldstein) ELSE 0.0 END AS c
           FROM weight_sets),
    sv AS (SELECT ws.set_id, idx.date, idx.conflict_events,
                  ws.a * idx.idx_weighted + ws.b * idx.idx_count + ws.c * idx.idx_goldstein
                    AS index_value
           FROM ws CROSS JOIN idx),
    ss AS (SELECT *, avg(index_value) OVER (PARTITION BY set_id ORDER BY date
                                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
                       AS index_smooth FROM sv),
    st AS (SELECT set_id, quantile_cont(index_value, 0.25) AS p25,
                  quantile_cont(index_value, 0.75) AS p75,
                  quantile_cont(index_value, 0.9) AS p90 FROM sv GROUP BY set_id),
    scen AS (SELECT v.*, {_band('v.index_value', 't')} AS category
             FROM ss v JOIN st t ON v.set_id = t.set_id)"""


WEIGHT_SCENARIOS_SQL = f"""WITH {_scenario_ctes()}
SELECT set_id, date, index_value, index_smooth, category FROM scen"""

SCENARIO_HEADLINES_SQL = f"WITH {_scenario_ctes()}, " + _headline_select(
    "scen", "2020-01-01", "2021-06-01", ("set_id",))

SCENARIO_BAND_AGREEMENT_SQL = f"""WITH {_scenario_ctes()}
SELECT s.set_id, count(i.category) AS months,
       count(*) FILTER (WHERE s.category = i.category) AS agreeing_months,
       CASE WHEN count(i.category) > 0
            THEN CAST(count(*) FILTER (WHERE s.category = i.category) AS DOUBLE) / count(i.category)
       END AS agreement
FROM scen s JOIN idx i ON s.date = i.date
GROUP BY s.set_id"""

# --------------------------------------------------------------------------- days and archives

FEED_DAY_SPAN_SQL = """
SELECT CAST(unnest(generate_series(CAST(min(file_date) AS TIMESTAMP),
                                   CAST(max(file_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
       AS date FROM feed_events"""


def classified_days(start: str, end: str, today: str) -> str:
    return f"""
    days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}',
                                                INTERVAL 1 DAY)) AS DATE) AS date),
    files AS (SELECT path, size_bytes > 0 AND members IS NOT NULL AND len(members) > 0
                     AS readable FROM archive_files),
    cls AS (SELECT d.date, f.readable,
              CASE WHEN f.readable THEN 'ok' WHEN f.readable IS NOT NULL THEN 'missing'
                   WHEN date_diff('day', d.date, DATE '{today}') <= 3 THEN 'not_published'
                   ELSE 'missing' END AS status,
              'landing/events/' || strftime(d.date, '%Y%m%d') || '.export.CSV.zip' AS path
            FROM days d LEFT JOIN files f
              ON f.path = 'landing/events/' || strftime(d.date, '%Y%m%d') || '.export.CSV.zip')"""


DAY_STATUS_SQL = f"WITH {classified_days('2019-01-01', '2021-07-21', '2021-07-22')} SELECT date, status FROM cls"

ARRIVAL_DATES_SQL = r"""
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.export\.CSV\.zip')
       THEN CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) END AS file_date
FROM archive_lines"""

_MISSING = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
            "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
_POSITIONS = ((1, "sqldate"), (7, "a1_country"), (17, "a2_country"), (26, "event_code"),
              (28, "root_code"), (30, "goldstein"), (31, "num_mentions"), (50, "action_geo"),
              (53, "action_lat"), (54, "action_long"), (57, "source_url"))


def _field(pos: int, name: str) -> str:
    raw = f"parts[{pos + 1}]"
    unq = (f"(CASE WHEN starts_with({raw}, '\"') THEN regexp_replace({raw}, '^\"([^\"]*)\"?', '\\1') "
           f"ELSE {raw} END)")
    return f"(CASE WHEN {unq} = '' OR {unq} IN {_list(_MISSING)} THEN NULL ELSE {unq} END) AS {name}"


def parsed_lines_from(source: str, keep: str) -> str:
    fields = ", ".join(_field(p, n) for p, n in _POSITIONS)
    return f"""
    SELECT {keep}, {fields}
    FROM (SELECT *, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS parts FROM {source}
          WHERE line <> '')"""


PARSED_LINES_SQL = parsed_lines_from("archive_lines", "file_name, line_no")

SCANNED_ARCHIVES_SQL = f"""WITH {classified_days('2021-07-01', '2021-07-21', '2021-07-22')}
SELECT c.date AS file_date, l.line_no, l.line, CAST(NULL AS VARCHAR) AS error
FROM cls c JOIN archive_lines l ON l.file_name = regexp_extract(c.path, '([^/]*)$', 1)
WHERE c.readable
UNION ALL
SELECT date, NULL, NULL, 'unreadable' FROM cls WHERE readable = FALSE"""

INGEST_SUMMARY_SQL = """
WITH vol AS (SELECT DISTINCT file_date AS date FROM feed_events),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2021-07-21',
                                            INTERVAL 1 DAY)) AS DATE) AS date),
c AS (""" + COLLAPSED_EVENTS_SQL + """)
SELECT (SELECT count(*) FROM vol) AS days_done,
       (SELECT count(*) FROM days WHERE date NOT IN (SELECT date FROM vol)) AS days_pending,
       (SELECT count(*) FROM c) AS events"""

_LANDING = classified_days("2021-07-01", "2021-07-21", "2021-07-22")

COMMITTED_LANDING_DAYS_SQL = f"""WITH {_LANDING},
blocked AS (SELECT min(date) AS b FROM cls WHERE status = 'not_published'),
ready AS (SELECT cls.* FROM cls, blocked WHERE blocked.b IS NULL OR cls.date < blocked.b),
counts AS (SELECT file_name, count(*) FILTER (WHERE line <> '') AS n FROM archive_lines
           GROUP BY file_name)
SELECT r.date, CAST(CASE WHEN r.status = 'ok' THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT)
       AS total_events, r.status
FROM ready r LEFT JOIN counts c ON c.file_name = regexp_extract(r.path, '([^/]*)$', 1)"""

_COMMITTED_LINES = f"""{_LANDING},
blocked AS (SELECT min(date) AS b FROM cls WHERE status = 'not_published'),
ready AS (SELECT cls.* FROM cls, blocked WHERE (blocked.b IS NULL OR cls.date < blocked.b)
          AND cls.status = 'ok'),
landed AS (SELECT r.date AS file_date, l.line_no, l.line FROM ready r
           JOIN archive_lines l ON l.file_name = regexp_extract(r.path, '([^/]*)$', 1)),
parsed AS ({parsed_lines_from("landed", "file_date, line_no")}),
all_rows AS (SELECT file_date, line_no, sqldate, a1_country, a2_country, event_code, root_code,
                    goldstein, num_mentions, action_geo, action_lat, action_long, source_url
             FROM parsed
             UNION ALL
             SELECT file_date, line_no, sqldate, a1_country, a2_country, event_code, root_code,
                    goldstein, num_mentions, action_geo, action_lat, action_long, source_url
             FROM feed_events)"""

UPDATED_INDEX_SQL = f"WITH {_COMMITTED_LINES}, " + _index_ctes(
    volume_source="all_rows",
    events_source="(" + collapsed_events_from(f"(SELECT * FROM all_rows WHERE {relevant_where()})") + ")"
) + " " + _index_select()

# A day is due at the first run that finds its archive or gives it up; it is recorded once all days
# before it are due as well, with the status that it has by then.
CLOCKED_DAYS_SQL = """WITH runs AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2021-07-02', TIMESTAMP '2021-07-25',
                                     INTERVAL 1 DAY)) AS DATE) AS today),
files AS (SELECT path, modified_at, size_bytes > 0 AND members IS NOT NULL AND len(members) > 0 AS readable
          FROM archive_files),
seen AS (
  SELECT d.today - 1 AS date, r.today, f.readable,
    CASE WHEN f.readable THEN 'ok' WHEN f.readable IS NOT NULL OR r.today - (d.today - 1) > 3
         THEN 'missing' END AS status,
    strftime(d.today - 1, '%Y%m%d') || '.export.CSV.zip' AS file_name
  FROM runs d JOIN runs r ON r.today >= d.today
  LEFT JOIN files f ON f.path = 'landing/events/' || strftime(d.today - 1, '%Y%m%d') || '.export.CSV.zip'
    AND f.modified_at <= CAST(r.today AS TIMESTAMP) + INTERVAL '13 hours 15 minutes'),
due AS (SELECT date, min(today) FILTER (WHERE status IS NOT NULL) AS first_run FROM seen GROUP BY date),
recorded AS (
  SELECT date, CASE WHEN bool_and(first_run IS NOT NULL) OVER w THEN max(first_run) OVER w END AS committed_on
  FROM due WINDOW w AS (ORDER BY date)),
n AS (SELECT file_name, count(*) AS n FROM archive_lines WHERE line != '' GROUP BY file_name)
SELECT r.date, CASE WHEN s.status = 'ok' THEN coalesce(n.n, 0) ELSE 0 END AS total_events, s.status,
  r.committed_on
FROM recorded r JOIN seen s ON s.date = r.date AND s.today = r.committed_on
LEFT JOIN n ON n.file_name = s.file_name"""

QUERIES = {
    "filter_codes": FILTER_CODES_SQL,
    "filter_dyad": FILTER_DYAD_SQL,
    "filter_keywords": FILTER_KEYWORDS_SQL,
    "filter_lateness": FILTER_LATENESS_SQL,
    "extract_events": RELEVANT_ROWS_SQL,
    "filter_funnel": FILTER_FUNNEL_SQL,
    "coerce_measures": COERCED_MEASURES_SQL,
    "collapse_events": COLLAPSED_EVENTS_SQL,
    "drop_unscored": SCORED_EVENTS_SQL,
    "weight_events": SEVERITY_WEIGHTED_EVENTS_SQL,
    "daily_volume": DAILY_VOLUME_SQL,
    "period_volume": MONTHLY_VOLUME_SQL,
    "resample_events": MONTHLY_EVENT_TOTALS_SQL,
    "attach_volume": MONTHS_WITH_VOLUME_SQL,
    "rate_per_volume": RATES_PER_VOLUME_SQL,
    "invert_score": INVERTED_SCORE_SQL,
    "base_level": BASE_LEVELS_SQL,
    "rebase": REBASED_COMPONENTS_SQL,
    "composite_index": COMPOSITE_INDEX_SQL,
    "trailing_mean": SMOOTHED_INDEX_SQL,
    "quantile_thresholds": BAND_THRESHOLDS_SQL,
    "band_by_quantiles": BANDED_INDEX_SQL,
    "code_counts": MONTHLY_CODE_COUNTS_SQL,
    "attach_code_counts": ATTACHED_CODE_COUNTS_SQL,
    "build_index": MONTHLY_INDEX_SQL,
    "restate_severity": RESTATED_SEVERITY_INDEX_SQL,
    "refilter_backfill": REFILTERED_INDEX_SQL,
    "refresh_index": MONTHLY_INDEX_SQL,
    "publish_index": MONTHLY_INDEX_SQL,
    "keyed_index_by_dyad": DYAD_INDEX_SQL,
    "keyed_index_by_place": PLACE_INDEX_SQL,
    "keyed_index_by_code": ROOT_CODE_INDEX_SQL,
    "index_vintages": INDEX_VINTAGES_SQL,
    "index_without_outlet": INDEX_WITHOUT_OUTLET_SQL,
    "filter_range": INDEX_IN_RANGE_SQL,
    "smooth_components": COMPONENTS_SMOOTHED_IN_RANGE_SQL,
    "latest_change": LATEST_CHANGE_SQL,
    "band_runs": BAND_RUNS_SQL,
    "series_peak": SERIES_PEAK_SQL,
    "series_extent": SERIES_EXTENT_SQL,
    "staleness": STALENESS_SQL,
    "detail_table": DETAIL_TABLE_SQL,
    "latest_row": LATEST_MONTH_SQL,
    "headline": HEADLINE_SQL,
    "keyed_headline_by_dyad": DYAD_HEADLINE_SQL,
    "keyed_headline_by_place": PLACE_HEADLINE_SQL,
    "keyed_headline_by_code": ROOT_CODE_HEADLINE_SQL,
    "lateness_profile": LATENESS_PROFILE_SQL,
    "code_breakdown": CODE_BREAKDOWN_SQL,
    "reweight_index": REWEIGHTED_INDEX_SQL,
    "reweight_scenarios": WEIGHT_SCENARIOS_SQL,
    "scenario_headlines": SCENARIO_HEADLINES_SQL,
    "scenario_band_agreement": SCENARIO_BAND_AGREEMENT_SQL,
    "calendar_spine": FEED_DAY_SPAN_SQL,
    "classify_days": DAY_STATUS_SQL,
    "stamp_arrival": ARRIVAL_DATES_SQL,
    "parse_feed": PARSED_LINES_SQL,
    "scan_archives": SCANNED_ARCHIVES_SQL,
    "sort_ledger": DAILY_VOLUME_SQL + " ORDER BY date",
    "ledger_roundtrip": DAILY_VOLUME_SQL,
    "store_roundtrip": COLLAPSED_EVENTS_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "stream_daily_volume": DAILY_VOLUME_SQL,
    "stream_collapse_events": COLLAPSED_EVENTS_SQL,
    "ingest_increment": COMMITTED_LANDING_DAYS_SQL,
    "backfill_chunked": COMMITTED_LANDING_DAYS_SQL,
    "stream_ingest": COMMITTED_LANDING_DAYS_SQL,
    "daily_update": UPDATED_INDEX_SQL,
    "month_revisions": MONTH_REVISIONS_SQL,
    "stream_daily_update": CLOCKED_DAYS_SQL,
    "withdraw_days": WITHDRAWN_DAYS_SQL,
}
