"""Reference SQL for the jobs, in DuckDB's dialect.

Each constant states what one job returns, over views named after the raw
tables (``incident_lines``, ``extract_lines``, ``offense_codes``,
``word_vectors``, ``cluster_seeds``). The tests run them with DuckDB and
compare the results with the Spark jobs. They are an independent statement
of the rules, so they favour plainness over speed.
"""

# Comma pieces of a line with trailing empty pieces dropped: the empty line
# gives one empty piece, a line of only commas none.
_PIECES = (
    "CASE WHEN line = '' THEN [''] "
    "WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"
)

_INT = "(regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS INTEGER) IS NOT NULL)"
_DEC = "regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"

CLASSIFIED_LINES_SQL = f"""
WITH pieces AS (
  SELECT line_id, file_name, line_no, received_at, line, {_PIECES} AS p
  FROM incident_lines WHERE line_no <> 1
), parsed AS (
  SELECT *, try_strptime(p[8], '%m/%d/%y %H:%M') AS ts FROM pieces
)
SELECT *,
  CASE WHEN len(p) <> 18 THEN 'pieces'
       WHEN p[15] = '' THEN 'no_latitude'
       WHEN NOT ({_INT.format('p[2]')} AND {_INT.format('p[10]')} AND {_INT.format('p[12]')}
                 AND {_DEC.format('p[15]')} AND {_DEC.format('p[16]')} AND ts IS NOT NULL)
         THEN 'unparsable'
  END AS reason
FROM parsed
"""

TYPED_INCIDENTS_SQL = f"""
SELECT line_id, p[1] AS id, TRY_CAST(p[2] AS INTEGER) AS offense_code,
  p[3] AS offense_code_group, p[4] AS offense_description, NULLIF(p[5], '') AS district,
  CASE WHEN {_INT.format('p[9]')} THEN TRY_CAST(p[9] AS INTEGER) END AS year,
  TRY_CAST(p[10] AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
  TRY_CAST(p[12] AS INTEGER) AS hour, p[11] AS day_of_week, p[14] AS street,
  TRY_CAST(p[15] AS DOUBLE) AS latitude, TRY_CAST(p[16] AS DOUBLE) AS longitude,
  CAST(ts AS DATE) AS occurred_on
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
"""

INCIDENT_LINE_QUARANTINE_SQL = f"""
SELECT line_id, file_name, line_no, line, reason
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""

INCIDENT_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS rank, line_id, id, offense_code,
  offense_code_group, year, month, day, hour, street, latitude, longitude
FROM ({TYPED_INCIDENTS_SQL}) ORDER BY line_id LIMIT 20
"""

DEDUP_INCIDENTS_SQL = f"""
SELECT * FROM ({TYPED_INCIDENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
"""

DEDUP_OFFENSE_CODES_SQL = """
SELECT code, min(name) AS name, count(*) AS n_rows, count(DISTINCT name) AS n_names
FROM offense_codes GROUP BY code
"""

TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS n
FROM (SELECT unnest({_PIECES}) AS token FROM incident_lines)
WHERE token NOT IN ('ads', 'dsa')
GROUP BY token
"""

TOKEN_FREQUENCY_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS rank, token, n
FROM ({TOKEN_COUNTS_SQL}) ORDER BY token LIMIT 10
"""

COUNT_BY_DATE_SQL = f"SELECT year, month, day, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL"

COUNT_BY_CATEGORY_SQL = f"""
SELECT offense_code_group, n,
  CAST(row_number() OVER (ORDER BY n DESC, offense_code_group) AS INTEGER) AS rank
FROM (SELECT offense_code_group, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL)
"""

COUNT_BY_MONTH_SQL = f"SELECT month, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL"

COUNT_BY_HOUR_SQL = f"SELECT hour, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL"

COUNT_BY_WEEK_SQL = f"""
SELECT CAST(date_trunc('week', occurred_on) AS DATE) AS week_start, count(*) AS n
FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL
"""

COUNT_BY_WEEKDAY_SQL = f"""
SELECT day_of_week,
  CAST(CASE WHEN min(isodow(occurred_on)) = max(isodow(occurred_on)) THEN min(isodow(occurred_on)) END AS INTEGER)
    AS weekday_no,
  count(*) AS n
FROM ({TYPED_INCIDENTS_SQL}) GROUP BY day_of_week
"""

_VALID_POINTS = f"SELECT * FROM ({TYPED_INCIDENTS_SQL}) WHERE latitude <> -1 AND longitude <> -1"

DENSITY_GRID_SQL = f"""
SELECT CAST(floor(latitude / 0.005::DOUBLE) AS BIGINT) AS cell_y,
  CAST(floor(longitude / 0.005::DOUBLE) AS BIGINT) AS cell_x, count(*) AS n
FROM ({_VALID_POINTS}) GROUP BY ALL
"""

DENSITY_GRID_BY_CATEGORY_SQL = f"""
SELECT offense_code_group, CAST(floor(latitude / 0.005::DOUBLE) AS BIGINT) AS cell_y,
  CAST(floor(longitude / 0.005::DOUBLE) AS BIGINT) AS cell_x, count(*) AS n
FROM ({_VALID_POINTS}) GROUP BY ALL
"""

WEEKDAY_HOUR_MATRIX_SQL = f"SELECT day_of_week, hour, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL"

CATEGORY_MONTH_TREND_SQL = f"""
SELECT offense_code_group, year, month, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL
"""

DISTRICT_DAILY_COUNTS_SQL = f"""
SELECT district, occurred_on, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL
"""

_EXTRACT_PIECES = "string_split(line, ',')"

EXTRACT_SCAN_SQL = f"""
SELECT line_id AS row_id,
  coalesce({_EXTRACT_PIECES}[1], '') AS incident_number,
  coalesce({_EXTRACT_PIECES}[2], '') AS offense_code_group,
  coalesce({_EXTRACT_PIECES}[3], '') AS occurred_on_date,
  coalesce({_EXTRACT_PIECES}[4], '') AS street,
  coalesce({_EXTRACT_PIECES}[5], '') AS lat,
  coalesce({_EXTRACT_PIECES}[6], '') AS long
FROM extract_lines WHERE split_part(line, ',', 1) <> 'INCIDENT_NUMBER'
"""

DATE_FILTERED_EXTRACT_SQL = f"""
WITH d AS (
  SELECT row_id, occurred_on_date, string_split(split_part(occurred_on_date, ' ', 1), '/') AS dp
  FROM ({EXTRACT_SCAN_SQL})
)
SELECT row_id, occurred_on_date FROM d
WHERE regexp_full_match(coalesce(dp[1], ''), '[0-9]+') AND regexp_full_match(coalesce(dp[2], ''), '[0-9]+')
  AND regexp_full_match(coalesce(dp[3], ''), '[0-9]+')
  AND 2000 + CAST(dp[3] AS INTEGER) = 2016 AND CAST(dp[1] AS INTEGER) = 7
"""

# Words of a field cut at single spaces, trailing empty words dropped.
_FIELD_WORDS = (
    "CASE WHEN offense_code_group = '' THEN [''] "
    "WHEN regexp_replace(offense_code_group, ' +$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(offense_code_group, ' +$', ''), ' ') END"
)

FUZZY_SCORE_SQL = f"""
SELECT row_id, CAST(
  coalesce(list_min(list_transform({_FIELD_WORDS}, lambda w: levenshtein('Larcny', w))), 10000)
  + coalesce(list_min(list_transform({_FIELD_WORDS}, lambda w: levenshtein('Theft', w))), 10000)
  AS INTEGER) AS score
FROM ({EXTRACT_SCAN_SQL})
"""

_DAILY_SERIES = f"""
WITH counts AS (SELECT occurred_on, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL),
days AS (
  SELECT CAST(unnest(generate_series(min(occurred_on), max(occurred_on), INTERVAL 1 DAY)) AS DATE) AS occurred_on
  FROM counts
)
SELECT days.occurred_on, coalesce(counts.n, 0) AS y FROM days LEFT JOIN counts USING (occurred_on)
"""

WEIGHTED_MOVING_AVERAGE_SQL = f"""
SELECT occurred_on, wma FROM (
  SELECT occurred_on,
    0.25e0 * y + 0.5e0 * lead(y, 1) OVER w + 0.25e0 * lead(y, 2) OVER w AS wma
  FROM ({_DAILY_SERIES}) WINDOW w AS (ORDER BY occurred_on)
) WHERE wma IS NOT NULL
"""

CENTERED_MOVING_AVERAGE_SQL = f"""
SELECT occurred_on, y,
  CASE WHEN count(y) OVER (ORDER BY occurred_on ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) = 7
       THEN sum(y) OVER (ORDER BY occurred_on ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) / 7e0 END AS cma_7,
  CASE WHEN count(y) OVER (ORDER BY occurred_on ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING) = 31
       THEN (sum(y) OVER (ORDER BY occurred_on ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING)
             + 0.5e0 * (lag(y, 15) OVER (ORDER BY occurred_on) + lead(y, 15) OVER (ORDER BY occurred_on))) / 30e0
  END AS cma_30
FROM ({_DAILY_SERIES})
"""

_POINTS_TO_SEEDS = f"""
SELECT p.line_id, s.seed_order AS cluster_id, p.latitude AS x, p.longitude AS y,
  (p.latitude - s.latitude) * (p.latitude - s.latitude)
  + (p.longitude - s.longitude) * (p.longitude - s.longitude) AS dist2
FROM ({_VALID_POINTS}) p CROSS JOIN (SELECT * FROM cluster_seeds WHERE seed_set = 1) s
"""

KMEANS_ASSIGN_SQL = f"""
SELECT line_id, cluster_id, dist2 FROM ({_POINTS_TO_SEEDS})
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY dist2, cluster_id) = 1
"""

KMEANS_STEP_SQL = f"""
WITH a AS (
  SELECT * FROM ({_POINTS_TO_SEEDS})
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY dist2, cluster_id) = 1
), g AS (
  SELECT cluster_id, count(*) AS size, avg(x) AS mx, avg(y) AS my, sum(dist2) AS sse FROM a GROUP BY ALL
), m AS (
  SELECT s.seed_order AS cluster_id, coalesce(g.size, 0) AS size,
    CASE WHEN g.size > 0 THEN g.mx ELSE s.latitude END AS latitude,
    CASE WHEN g.size > 0 THEN g.my ELSE s.longitude END AS longitude,
    s.latitude AS ox, s.longitude AS oy, coalesce(g.sse, 0e0) AS sse_before
  FROM (SELECT * FROM cluster_seeds WHERE seed_set = 1) s LEFT JOIN g ON g.cluster_id = s.seed_order
)
SELECT cluster_id, size, latitude, longitude,
  (latitude - ox) * (latitude - ox) + (longitude - oy) * (longitude - oy) AS shift2, sse_before
FROM m
"""

# Space pieces of a vector line with trailing empty pieces dropped.
_VECTOR_PIECES = (
    "CASE WHEN line = '' THEN [''] "
    "WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END"
)

WORD_VECTOR_SCAN_SQL = f"""
WITH v AS (SELECT line_no, {_VECTOR_PIECES} AS p FROM word_vectors)
SELECT p[1] AS word, list_transform(p[2:], lambda x: CAST(x AS DOUBLE)) AS vector, line_no
FROM v
WHERE len(p) = 51
  AND len(list_filter(p[2:], lambda x: NOT {_DEC.format('x')})) = 0
QUALIFY row_number() OVER (PARTITION BY p[1] ORDER BY line_no DESC) = 1
"""

_TEXT_WORDS = f"""
SELECT DISTINCT lower(unnest(
  CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, ' +$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END)) AS word
FROM (SELECT ({_PIECES})[2] AS t, len({_PIECES}) AS np FROM extract_lines) WHERE np >= 2
"""

_VOCABULARY = f"""
SELECT word, vector FROM ({WORD_VECTOR_SCAN_SQL})
WHERE word = 'violence' OR word IN ({_TEXT_WORDS})
"""

VOCABULARY_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM ({_VOCABULARY})) AS n_words,
       (SELECT count(*) FROM ({WORD_VECTOR_SCAN_SQL})) AS n_vectors
"""

WORD_ANCHOR_DISTANCE_SQL = f"""
WITH vocab AS ({_VOCABULARY}),
anchor AS (SELECT vector AS av FROM vocab WHERE word = 'violence')
SELECT word, sqrt(list_sum(list_transform(list_zip(vector, av), lambda z: (z[1] - z[2]) * (z[1] - z[2]))))
  AS distance
FROM vocab, anchor
"""

CONCEPT_VOCABULARY_SQL = _VOCABULARY

_LINE_WORDS = f"""
SELECT line_id, line, CASE WHEN len({_PIECES}) >= 2 THEN ({_PIECES})[2] END AS t
FROM extract_lines
"""

EXTRACT_CONCEPT_DISTANCE_SQL = f"""
WITH lw AS ({_LINE_WORDS}),
tok AS (
  SELECT line_id, lower(unnest(
    CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END)) AS word
  FROM lw WHERE t IS NOT NULL
),
best AS (SELECT line_id, min(distance) AS d FROM tok JOIN ({WORD_ANCHOR_DISTANCE_SQL}) USING (word) GROUP BY line_id)
SELECT lw.line_id, best.d AS min_distance FROM lw LEFT JOIN best USING (line_id)
"""

CONCEPT_FILTER_EXPORT_SQL = f"""
SELECT e.line_id, e.line FROM extract_lines e
JOIN ({EXTRACT_CONCEPT_DISTANCE_SQL}) c USING (line_id)
WHERE c.min_distance < 6.1e0
"""

INCIDENT_MERGE_UPSERT_SQL = f"""
WITH t AS (
  SELECT typed.*, l.received_at, l.file_name, l.line_no
  FROM ({TYPED_INCIDENTS_SQL}) typed JOIN incident_lines l USING (line_id)
)
SELECT id, offense_code, line_id, received_at, offense_code_group, offense_description, district,
  year, month, day, hour, day_of_week, street, latitude, longitude, occurred_on
FROM t
QUALIFY row_number() OVER (PARTITION BY id, offense_code
                           ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
"""

# The default search: category words 'Vandalsm', any street, year 2017.
_SEARCH_SCORED = f"""
WITH r AS (
  SELECT *, string_split(split_part(occurred_on_date, ' ', 1), '/') AS dp,
    {_FIELD_WORDS} AS fw
  FROM ({EXTRACT_SCAN_SQL})
)
SELECT row_id, incident_number, offense_code_group, occurred_on_date, street, lat, long,
  CAST(coalesce(list_min(list_transform(fw, lambda w: levenshtein('Vandalsm', w))), 10000) AS INTEGER) AS score
FROM r
WHERE regexp_full_match(coalesce(dp[3], ''), '[0-9]+') AND 2000 + CAST(dp[3] AS INTEGER) = 2017
"""

INCIDENT_SEARCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score, row_id) AS INTEGER) AS rank, row_id, incident_number,
  offense_code_group, occurred_on_date, street, lat, long, score
FROM ({_SEARCH_SCORED}) WHERE score < 5 ORDER BY score, row_id LIMIT 10
"""

EXPORT_LATENESS_REPORT_SQL = f"""
WITH c AS (
  SELECT *, make_date(CAST(regexp_extract(file_name, '_([0-9]{{4}})_([0-9]{{2}})[.]csv$', 1) AS INTEGER),
                      CAST(regexp_extract(file_name, '_([0-9]{{4}})_([0-9]{{2}})[.]csv$', 2) AS INTEGER), 1)
           AS export_month,
         CAST(ts AS DATE) AS occurred_on
  FROM ({CLASSIFIED_LINES_SQL})
)
SELECT file_name, export_month, count(*) AS data_lines,
  count(*) FILTER (WHERE reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE reason IS NULL AND occurred_on < export_month) AS late,
  CAST(max(CASE WHEN reason IS NULL THEN date_diff('month', date_trunc('month', occurred_on), export_month) END)
       AS INTEGER) AS max_lag_months
FROM c GROUP BY file_name, export_month
"""

def _holt_winters_run(multiplicative: bool, fill: bool) -> str:
    """Holt-Winters with a weekly season (p = 7) at alpha 0.3, beta 0.1, gamma 0.1.

    Per district series, days zero-filled when ``fill``, else observed days
    only. ``run`` holds the state after each step i: level lv = L[i], trend
    tr = B[i], the season ring (slot j % 7 holds S[j]), the fitted value and
    observation of t = i + 6, and the running squared error.
    """
    def op(a: str, b: str) -> str:
        return f"(({a}) / ({b}))" if multiplicative else f"(({a}) - ({b}))"

    s_now = "r.ring[r.i % 7 + 1]"
    new_level = f"0.3e0 * {op('x.y', s_now)} + 0.7e0 * (r.lv + r.tr)"
    fitted = f"(r.lv + r.tr) * {s_now}" if multiplicative else f"r.lv + r.tr + {s_now}"
    if fill:
        series = f"""
counts AS (SELECT district, occurred_on, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL),
bounds AS (SELECT district, min(occurred_on) AS lo, max(occurred_on) AS hi FROM counts GROUP BY district),
days AS (
  SELECT district, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS occurred_on FROM bounds
),
series AS (
  SELECT d.district, d.occurred_on, CAST(coalesce(c.n, 0) AS DOUBLE) AS y,
    CAST(row_number() OVER (PARTITION BY d.district ORDER BY d.occurred_on) - 1 AS INTEGER) AS t
  FROM days d LEFT JOIN counts c
    ON d.district IS NOT DISTINCT FROM c.district AND d.occurred_on = c.occurred_on
),"""
    else:
        series = f"""
counts AS (SELECT district, occurred_on, count(*) AS n FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL),
series AS (
  SELECT district, occurred_on, CAST(n AS DOUBLE) AS y,
    CAST(row_number() OVER (PARTITION BY district ORDER BY occurred_on) - 1 AS INTEGER) AS t
  FROM counts
),"""
    centre = "s / avg_s" if multiplicative else "s - avg_s"
    return f"""
WITH RECURSIVE{series}
lengths AS (SELECT district, count(*) AS n, max(occurred_on) AS last_day FROM series GROUP BY district),
head AS (
  SELECT s.district, t, y,
    CASE WHEN t BETWEEN 3 AND 10
         THEN sum(y) OVER (PARTITION BY s.district ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) / 7e0
    END AS m
  FROM series s JOIN lengths l ON s.district IS NOT DISTINCT FROM l.district
  WHERE l.n >= 14 AND t < 14
),
line AS (
  SELECT district, regr_intercept(m, t - 2) AS level0, regr_slope(m, t - 2) AS trend0
  FROM head WHERE m IS NOT NULL GROUP BY district
),
resid AS (
  SELECT district, t, CASE WHEN m IS NOT NULL AND m <> 0 THEN {op('y', 'm')} ELSE 0e0 END AS r FROM head
),
phase AS (
  SELECT a.district, a.t AS j,
    CASE WHEN a.r = 0 OR b.r = 0 THEN a.r + b.r ELSE (a.r + b.r) / 2 END AS s
  FROM resid a JOIN resid b ON a.district IS NOT DISTINCT FROM b.district AND b.t = a.t + 7
  WHERE a.t < 7
),
season0 AS (
  SELECT district, list({centre} ORDER BY j) AS season
  FROM (SELECT *, avg(s) OVER (PARTITION BY district) AS avg_s FROM phase) GROUP BY district
),
run AS (
  SELECT l.district, 0 AS i, l.level0 AS lv, l.trend0 AS tr, s.season AS ring, 0e0 AS sse,
    CAST(NULL AS DOUBLE) AS fit, CAST(NULL AS DOUBLE) AS obs
  FROM line l JOIN season0 s ON l.district IS NOT DISTINCT FROM s.district
  UNION ALL
  SELECT r.district, r.i + 1,
    {new_level},
    0.1e0 * (({new_level}) - r.lv) + 0.9e0 * r.tr,
    list_transform(range(7), lambda k: CASE WHEN k = r.i % 7
      THEN 0.1e0 * {op('x.y', new_level)} + 0.9e0 * {s_now}
      ELSE r.ring[k + 1] END),
    r.sse + (x.y - ({fitted})) * (x.y - ({fitted})),
    {fitted},
    x.y
  FROM run r JOIN series x ON x.district IS NOT DISTINCT FROM r.district AND x.t = r.i + 7
)
"""


_HW_ADDITIVE_RUN = _holt_winters_run(multiplicative=False, fill=True)

HW_SSE_SQL = _HW_ADDITIVE_RUN + """
, final AS (SELECT district, max_by(sse, i) AS sse FROM run GROUP BY district)
SELECT l.district, CAST(l.n AS INTEGER) AS n,
  CASE WHEN l.n >= 14 THEN f.sse END AS sse,
  CASE WHEN l.n >= 14 THEN 'ok' ELSE 'too_short' END AS status
FROM lengths l LEFT JOIN final f ON l.district IS NOT DISTINCT FROM f.district
"""

HW_COMPONENTS_ADDITIVE_SQL = _HW_ADDITIVE_RUN + """
SELECT r.district, CAST(r.i + 6 AS INTEGER) AS t, s.occurred_on, r.obs AS y, r.fit AS fitted,
  r.lv AS level, r.tr AS trend, r.ring[(r.i + 6) % 7 + 1] AS season
FROM run r JOIN series s ON s.district IS NOT DISTINCT FROM r.district AND s.t = r.i + 6
WHERE r.i >= 1
"""

HW_FORECAST_SQL = _HW_ADDITIVE_RUN + """
, final AS (
  SELECT district, max_by(lv, i) AS lv, max_by(tr, i) AS tr, max_by(ring, i) AS ring FROM run GROUP BY district
)
SELECT f.district, CAST(h AS INTEGER) AS h, CAST(l.last_day + CAST(h AS INTEGER) AS DATE) AS forecast_on,
  f.lv + h * f.tr + f.ring[CAST((l.n - 7 + (h - 1) % 7) % 7 AS INTEGER) + 1] AS forecast
FROM final f JOIN lengths l ON f.district IS NOT DISTINCT FROM l.district,
  range(1, 29) AS hs(h)
"""

HW_INITIAL_STATE_SQL = _HW_ADDITIVE_RUN + """
SELECT l.district, CAST(j AS INTEGER) AS phase, l.level0 AS level, l.trend0 AS trend, s.season[j + 1] AS season
FROM line l JOIN season0 s ON l.district IS NOT DISTINCT FROM s.district, range(0, 7) AS js(j)
"""

HW_COMPONENTS_MULTIPLICATIVE_SQL = _holt_winters_run(multiplicative=True, fill=False) + """
SELECT r.district, CAST(r.i + 6 AS INTEGER) AS t, s.occurred_on, r.obs AS y, r.fit AS fitted,
  r.lv AS level, r.tr AS trend, r.ring[(r.i + 6) % 7 + 1] AS season
FROM run r JOIN series s ON s.district IS NOT DISTINCT FROM r.district AND s.t = r.i + 6
WHERE r.i >= 1
"""

_CSV_HEADER_NAMES = [
    "INCIDENT_NUMBER", "OFFENSE_CODE", "OFFENSE_CODE_GROUP", "OFFENSE_DESCRIPTION", "DISTRICT",
    "REPORTING_AREA", "SHOOTING", "OCCURRED_ON_DATE", "YEAR", "MONTH", "DAY_OF_WEEK", "HOUR",
    "UCR_PART", "STREET", "Lat", "Long", "Location",
]

# Quote-aware fields: a well-formed line is exactly its raw fields joined by commas.
_CSV_FIELDS = """
WITH f AS (
  SELECT line_id, line,
    regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,"]*)', 1) AS raw
  FROM incident_lines
  WHERE line_no <> 1 AND line <> ''
    AND line <> (SELECT min(line) FROM incident_lines WHERE line_no = 1)
)
SELECT line_id,
  list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
    AS fld
FROM f WHERE array_to_string(raw, ',') = line AND len(raw) = 17
"""

INCIDENT_CSV_SCAN_SQL = (
    "SELECT line_id, "
    + ", ".join(f"nullif(fld[{i + 1}], '') AS \"{name}\"" for i, name in enumerate(_CSV_HEADER_NAMES))
    + f" FROM ({_CSV_FIELDS})"
)

INCIDENT_CODE_JOIN_SQL = f"""
WITH inc AS (
  SELECT * FROM ({INCIDENT_CSV_SCAN_SQL})
  QUALIFY row_number() OVER (PARTITION BY "INCIDENT_NUMBER" ORDER BY line_id) = 1
),
codes AS (SELECT code, min(name) AS name FROM offense_codes GROUP BY code)
SELECT inc."INCIDENT_NUMBER", codes.name AS "NAME", inc."OFFENSE_CODE_GROUP", inc."DISTRICT", inc."Lat", inc."Long"
FROM inc FULL OUTER JOIN codes ON inc."OFFENSE_CODE" = codes.code
"""

UNMATCHED_OFFENSE_CODES_SQL = f"""
WITH used AS (
  SELECT "OFFENSE_CODE" AS code, count(*) AS n FROM ({INCIDENT_CSV_SCAN_SQL})
  WHERE "OFFENSE_CODE" IS NOT NULL GROUP BY 1
),
listed AS (SELECT code, count(*) AS n FROM offense_codes GROUP BY code)
SELECT coalesce(u.code, l.code) AS code,
  CASE WHEN l.code IS NULL THEN 'incidents_only' ELSE 'list_only' END AS side,
  coalesce(u.n, l.n) AS n
FROM used u FULL OUTER JOIN listed l ON u.code = l.code
WHERE u.code IS NULL OR l.code IS NULL
"""

INGEST_PATH_DIFFERENCE_SQL = f"""
WITH a AS (SELECT line_id FROM ({INCIDENT_CSV_SCAN_SQL})),
b AS (SELECT line_id FROM ({TYPED_INCIDENTS_SQL}))
SELECT line_id, 'csv_only' AS side FROM (SELECT line_id FROM a EXCEPT SELECT line_id FROM b)
UNION ALL
SELECT line_id, 'split_only' AS side FROM (SELECT line_id FROM b EXCEPT SELECT line_id FROM a)
"""

SORT_INCIDENTS_SQL = f"""
SELECT * FROM ({TYPED_INCIDENTS_SQL})
ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, hour NULLS FIRST, line_id
"""

DISTRICT_MONTH_COUNTS_SQL = f"""
SELECT district, CAST(date_trunc('month', occurred_on) AS DATE) AS month_start, count(*) AS n
FROM ({TYPED_INCIDENTS_SQL}) GROUP BY ALL
"""

PROFILE_JSON_EXPORT_SQL = f"""
SELECT 'count_by_date' AS profile, count(*) AS n_rows FROM ({COUNT_BY_DATE_SQL})
UNION ALL SELECT 'count_by_week', count(*) FROM ({COUNT_BY_WEEK_SQL})
UNION ALL SELECT 'count_by_month', count(*) FROM ({COUNT_BY_MONTH_SQL})
UNION ALL SELECT 'count_by_weekday', count(*) FROM ({COUNT_BY_WEEKDAY_SQL})
UNION ALL SELECT 'count_by_hour', count(*) FROM ({COUNT_BY_HOUR_SQL})
UNION ALL SELECT 'count_by_category', count(*) FROM ({COUNT_BY_CATEGORY_SQL})
"""

# The default search over the first 30 extract lines only.
PREVIEW_SEARCH_SQL = "SELECT rank, row_id, offense_code_group, street, score FROM (" + INCIDENT_SEARCH_SQL.replace(
    "FROM extract_lines WHERE", "FROM (SELECT * FROM extract_lines ORDER BY line_id LIMIT 30) WHERE"
) + ")"

# The default search over the concept filter's lines only.
CONCEPT_SEARCH_SQL = (
    "SELECT rank, row_id, offense_code_group, occurred_on_date, street, score FROM ("
    + INCIDENT_SEARCH_SQL.replace("FROM extract_lines WHERE", f"FROM ({CONCEPT_FILTER_EXPORT_SQL}) WHERE")
    + ")"
)

OFFENSE_PAIRS_SQL = f"""
WITH g AS (SELECT DISTINCT id, offense_code_group AS grp FROM ({TYPED_INCIDENTS_SQL})),
single AS (SELECT grp, count(*) AS n FROM g GROUP BY grp),
pairs AS (
  SELECT a.grp AS group_a, b.grp AS group_b, count(*) AS n
  FROM g a JOIN g b ON a.id = b.id AND a.grp < b.grp GROUP BY ALL
)
SELECT group_a, group_b, pairs.n, a.n AS n_a, b.n AS n_b,
  pairs.n * (SELECT count(DISTINCT id) FROM g) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.grp = group_a JOIN single b ON b.grp = group_b
"""

_STREET_KEY = "nullif(lower(trim(regexp_replace({0}, ' +', ' ', 'g'), ' ')), '')"

INCIDENT_LOCATION_REPAIR_SQL = f"""
WITH known AS (SELECT *, {_STREET_KEY.format('street')} AS k FROM ({_VALID_POINTS})),
lost AS (
  SELECT line_id, id, {_STREET_KEY.format('street')} AS k FROM ({TYPED_INCIDENTS_SQL})
  WHERE latitude = -1 OR longitude = -1
  UNION ALL
  SELECT line_id, p[1], {_STREET_KEY.format('p[14]')} FROM ({CLASSIFIED_LINES_SQL})
  WHERE reason = 'no_latitude' AND {_INT.format('p[2]')} AND {_INT.format('p[10]')}
    AND {_INT.format('p[12]')} AND ts IS NOT NULL
),
own AS (SELECT id, avg(latitude) AS y, avg(longitude) AS x FROM known GROUP BY id),
street AS (SELECT k, avg(latitude) AS y, avg(longitude) AS x FROM known GROUP BY k)
SELECT line_id, lost.id, coalesce(own.y, street.y) AS latitude, coalesce(own.x, street.x) AS longitude,
  CASE WHEN own.y IS NOT NULL THEN 'incident' WHEN street.y IS NOT NULL THEN 'street' ELSE 'none' END AS located_by
FROM lost LEFT JOIN own ON own.id = lost.id LEFT JOIN street ON street.k = lost.k
"""

CONCEPT_TAGS_SQL = " UNION ALL ".join(
    f"SELECT line_id, '{anchor}' AS anchor, min_distance AS distance FROM ("
    + EXTRACT_CONCEPT_DISTANCE_SQL.replace("'violence'", f"'{anchor}'") + ") WHERE min_distance < 6.1e0"
    for anchor in ("violence", "theft", "fraud", "traffic")
)

UNUSUAL_DAYS_SQL = f"""
SELECT district, occurred_on, y, fitted, (y - fitted) / sd AS z
FROM (SELECT *, sqrt(avg((y - fitted) * (y - fitted)) OVER (PARTITION BY district)) AS sd
      FROM ({HW_COMPONENTS_ADDITIVE_SQL}))
WHERE abs(y - fitted) > 3 * sd
"""

NEAR_REPEAT_REPORT_SQL = f"""
WITH points AS (SELECT * FROM ({DEDUP_INCIDENTS_SQL}) WHERE latitude <> -1 AND longitude <> -1),
repeats AS (
  SELECT a.line_id, min(a.occurred_on - b.occurred_on) AS days_since
  FROM points a JOIN points b ON a.offense_code_group = b.offense_code_group
    AND b.occurred_on BETWEEN a.occurred_on - 14 AND a.occurred_on - 1
    AND (a.latitude - b.latitude) * (a.latitude - b.latitude)
      + (a.longitude - b.longitude) * (a.longitude - b.longitude) <= 0.000004e0
  GROUP BY a.line_id
)
SELECT offense_code_group, CAST(days_since AS INTEGER) AS days_since, count(*) AS n
FROM points LEFT JOIN repeats USING (line_id) GROUP BY ALL
"""
