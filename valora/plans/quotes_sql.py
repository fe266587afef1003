"""DuckDB SQL stating what the quote queries return (tests compare with it)."""

# Parsed quote lines: curve id, tenor, value and the bad flag.
PARSED_QUOTES = r"""
p AS (
  SELECT file_name, line_no, value_date, identifier, px_last, received_at,
         NULLIF(regexp_extract(identifier, '[A-Z]+'), '') AS curve_id,
         TRY_CAST(NULLIF(regexp_extract(identifier, '[0-9]+'), '') AS INTEGER) AS tenor,
         CASE WHEN regexp_full_match(trim(px_last, ' ' || chr(160)), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(px_last, ' ' || chr(160)) AS DECIMAL(20,12)) END AS value
  FROM quote_lines),
pq AS (
  SELECT *, (value_date IS NULL OR curve_id IS NULL OR tenor IS NULL OR value IS NULL) AS bad FROM p)"""

# Per file and key; accepted files; keyed quotes (last wins).
KEYED_QUOTES = PARSED_QUOTES + r""",
fk AS (
  SELECT file_name, value_date, curve_id, tenor, bool_or(bad) AS any_bad,
         min(value) AS vmin, max(value) AS vmax, max(received_at) AS received_at
  FROM pq GROUP BY file_name, value_date, curve_id, tenor),
acc AS (
  SELECT file_name FROM fk GROUP BY file_name
  HAVING NOT bool_or(any_bad) AND NOT bool_or(coalesce(vmin <> vmax, false))),
ranked AS (
  SELECT value_date, curve_id AS swap_id, tenor, vmin AS value, received_at, file_name,
         row_number() OVER (PARTITION BY value_date, curve_id, tenor
                            ORDER BY received_at DESC, file_name DESC) AS rn
  FROM fk WHERE file_name IN (SELECT file_name FROM acc)),
keyed AS (
  SELECT value_date, swap_id, tenor, 1 AS settlement_freq, value, received_at AS last_updated
  FROM ranked WHERE rn = 1)"""

INGEST_SWAP_QUOTES = "WITH " + KEYED_QUOTES + "\nSELECT * FROM keyed"

LOAD_QUOTE_LINES = "WITH " + PARSED_QUOTES + """
SELECT DISTINCT file_name, line_no, value_date, curve_id, tenor, value, bad FROM pq"""

QUOTE_FILE_REJECTS = "WITH " + PARSED_QUOTES + """,
nb AS (SELECT file_name, count(DISTINCT line_no) AS n_bad FROM pq WHERE bad GROUP BY file_name),
nc AS (SELECT file_name, count(*) AS n_conflict FROM (
         SELECT file_name, value_date, curve_id, tenor FROM pq
         WHERE value_date IS NOT NULL AND curve_id IS NOT NULL AND tenor IS NOT NULL
         GROUP BY ALL HAVING count(DISTINCT value) > 1) GROUP BY file_name)
SELECT coalesce(nb.file_name, nc.file_name) AS file_name,
       CAST(coalesce(n_bad, 0) AS BIGINT) AS n_bad, CAST(coalesce(n_conflict, 0) AS BIGINT) AS n_conflict,
       CASE WHEN coalesce(n_bad, 0) > 0 THEN 'bad_line' ELSE 'conflict' END AS reason
FROM nb FULL OUTER JOIN nc ON nb.file_name = nc.file_name"""

QUOTE_KEY_VIOLATIONS = "WITH " + PARSED_QUOTES + """,
d AS (SELECT DISTINCT file_name, line_no, value_date, curve_id, tenor, value FROM pq)
SELECT file_name, value_date, curve_id, tenor, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_values
FROM d GROUP BY file_name, value_date, curve_id, tenor
HAVING value_date IS NULL OR curve_id IS NULL OR tenor IS NULL
    OR count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1"""

NORMALIZE_QUOTES = "WITH " + PARSED_QUOTES + """
SELECT value_date, swap_id, tenor, 1 AS settlement_freq, value, last_updated FROM (
  SELECT DISTINCT file_name, value_date, curve_id AS swap_id, tenor, value, received_at AS last_updated FROM pq)"""

PARSE_TICKERS = """
SELECT identifier, NULLIF(regexp_extract(identifier, '[A-Z]+'), '') AS curve_id,
       TRY_CAST(NULLIF(regexp_extract(identifier, '[0-9]+'), '') AS INTEGER) AS tenor
FROM (SELECT DISTINCT identifier FROM quote_lines)"""

DISTINCT_QUOTE_LINES = "SELECT DISTINCT * FROM quote_lines"

LATE_QUOTE_LINES = """
SELECT DISTINCT file_name, line_no, value_date, identifier,
       CAST(CAST(received_at AS DATE) - value_date AS INTEGER) AS lag_days
FROM quote_lines
WHERE value_date IS NOT NULL AND CAST(received_at AS DATE) - value_date > 7"""

UPSERT_QUOTES_BY_ARRIVAL_DAY = r"""
WITH d AS (SELECT max(CAST(received_at AS DATE)) AS day FROM quote_lines),
p AS (
  SELECT q.*, CAST(received_at AS DATE) < d.day AS is_target, CAST(received_at AS DATE) = d.day AS is_batch,
         NULLIF(regexp_extract(identifier, '[A-Z]+'), '') AS curve_id,
         TRY_CAST(NULLIF(regexp_extract(identifier, '[0-9]+'), '') AS INTEGER) AS tenor,
         CASE WHEN regexp_full_match(trim(px_last, ' ' || chr(160)), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(px_last, ' ' || chr(160)) AS DECIMAL(20,12)) END AS value
  FROM quote_lines q, d),
pq AS (SELECT *, (value_date IS NULL OR curve_id IS NULL OR tenor IS NULL OR value IS NULL) AS bad FROM p),
fk AS (
  SELECT is_batch, file_name, value_date, curve_id, tenor,
         bool_or(bad) AS any_bad, min(value) AS vmin, max(value) AS vmax, max(received_at) AS received_at
  FROM pq WHERE is_target OR is_batch GROUP BY is_batch, file_name, value_date, curve_id, tenor),
acc AS (
  SELECT is_batch, file_name FROM fk GROUP BY is_batch, file_name
  HAVING NOT bool_or(any_bad) AND NOT bool_or(coalesce(vmin <> vmax, false))),
ranked AS (
  SELECT is_batch, value_date, curve_id AS swap_id, tenor, vmin AS value, received_at,
         row_number() OVER (PARTITION BY is_batch, value_date, curve_id, tenor
                            ORDER BY received_at DESC, file_name DESC) AS rn
  FROM fk WHERE (is_batch, file_name) IN (SELECT (is_batch, file_name) FROM acc)),
t AS (SELECT * FROM ranked WHERE rn = 1 AND NOT is_batch),
b AS (SELECT * FROM ranked WHERE rn = 1 AND is_batch)
SELECT value_date, swap_id, tenor, 1 AS settlement_freq, value, received_at AS last_updated FROM b
UNION ALL
SELECT t.value_date, t.swap_id, t.tenor, 1, t.value, t.received_at FROM t
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.value_date = t.value_date AND b.swap_id = t.swap_id
                  AND b.tenor = t.tenor)"""

QUOTE_REVISIONS = "WITH " + KEYED_QUOTES + """,
r AS (SELECT value_date, curve_id, tenor, vmin AS value, received_at, file_name FROM fk
      WHERE file_name IN (SELECT file_name FROM acc))
SELECT value_date, curve_id, tenor, CAST(count(DISTINCT value) AS BIGINT) AS n_versions,
       arg_min(value, (received_at, file_name)) AS first_value,
       arg_max(value, (received_at, file_name)) AS last_value
FROM r GROUP BY value_date, curve_id, tenor HAVING count(DISTINCT value) > 1"""

QUOTE_TENOR_COVERAGE = "WITH " + KEYED_QUOTES + """,
pairs AS (SELECT DISTINCT value_date, swap_id FROM keyed),
liq AS (
  SELECT pairs.value_date, pairs.swap_id, unnest(list_distinct(coalesce(s.tenors, [2, 3, 5, 10]))) AS tenor
  FROM pairs LEFT JOIN curve_settings s ON s.swap_id = pairs.swap_id)
SELECT l.value_date, l.swap_id, CAST(count(k.tenor) AS INTEGER) AS n_tenors,
       list_sort(coalesce(list(l.tenor) FILTER (WHERE k.tenor IS NULL), [])) AS missing
FROM liq l LEFT JOIN keyed k ON k.value_date = l.value_date AND k.swap_id = l.swap_id AND k.tenor = l.tenor
GROUP BY l.value_date, l.swap_id"""

QUOTE_DAILY_COUNTS = "WITH " + PARSED_QUOTES + """,
d AS (SELECT DISTINCT file_name, line_no, CAST(received_at AS DATE) AS day, value_date, curve_id, tenor, bad FROM pq)
SELECT day, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS n_bad,
       CAST(count(DISTINCT (value_date, curve_id, tenor)) FILTER (WHERE NOT bad) AS BIGINT) AS n_keys
FROM d GROUP BY day"""

LATEST_QUOTE_PER_TENOR = "WITH " + KEYED_QUOTES + """
SELECT swap_id, tenor, max(value_date) AS value_date, arg_max(value, value_date) AS value
FROM keyed GROUP BY swap_id, tenor"""

# Pending pairs: quoted pairs without any stored header.
PENDING = KEYED_QUOTES + """,
pending AS (
  SELECT DISTINCT value_date, swap_id FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM curve_headers h WHERE h.value_date = k.value_date AND h.swap_id = k.swap_id))"""

CURVES_PENDING = "WITH " + PENDING + "\nSELECT * FROM pending"

FIRST_PENDING_CURVES = "WITH " + PENDING + "\nSELECT * FROM pending ORDER BY value_date, swap_id LIMIT 1"

CURVE_INPUTS = "WITH " + PENDING + """,
liq AS (
  SELECT p.value_date, p.swap_id, unnest(list_distinct(coalesce(s.tenors, [2, 3, 5, 10]))) AS tenor
  FROM pending p LEFT JOIN curve_settings s ON s.swap_id = p.swap_id),
q AS (SELECT k.value_date, k.swap_id, k.tenor, CAST(k.value AS DOUBLE) AS rate FROM keyed k
      JOIN liq USING (value_date, swap_id, tenor))
SELECT value_date, swap_id, list(rate ORDER BY tenor) AS par_rates, list(tenor ORDER BY tenor) AS par_maturities,
       CAST(count(*) AS INTEGER) AS n_tenors
FROM q GROUP BY value_date, swap_id"""

STALE_CURVES_AFTER_REVISION = "WITH " + KEYED_QUOTES + """,
f AS (SELECT projection_id, value_date, swap_id, last_updated FROM curve_headers WHERE NOT starts_with(swap_id, 'EIOPA_')),
liq AS (
  SELECT f.projection_id, f.value_date, f.swap_id, f.last_updated,
         unnest(list_distinct(coalesce(s.tenors, [2, 3, 5, 10]))) AS tenor
  FROM f LEFT JOIN curve_settings s ON s.swap_id = f.swap_id)
SELECT l.projection_id, l.value_date, l.swap_id, CAST(count(DISTINCT l.tenor) AS BIGINT) AS n_revised
FROM liq l JOIN keyed k ON k.value_date = l.value_date AND k.swap_id = l.swap_id AND k.tenor = l.tenor
WHERE CAST(k.last_updated AS DATE) > l.last_updated
GROUP BY l.projection_id, l.value_date, l.swap_id"""

KEEP_QUOTE_VERSIONS = "WITH " + KEYED_QUOTES + """,
seen AS (SELECT value_date, swap_id, tenor, value, file_name, received_at,
                lag(value) OVER (PARTITION BY value_date, swap_id, tenor ORDER BY received_at, file_name) AS before
         FROM ranked)
SELECT value_date, swap_id, tenor, CAST(row_number() OVER w AS INTEGER) AS version, value, file_name,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM seen WHERE before IS NULL OR value <> before
WINDOW w AS (PARTITION BY value_date, swap_id, tenor ORDER BY received_at, file_name)"""

# Medians as sorted lists, so that the mean of the middle two stays an exact decimal.
SCREEN_QUOTE_MOVES = "WITH " + KEYED_QUOTES + """,
days AS (SELECT swap_id, value_date, lag(value_date) OVER (PARTITION BY swap_id ORDER BY value_date) AS last_day
         FROM (SELECT DISTINCT swap_id, value_date FROM keyed)),
moves AS (SELECT k.value_date, k.swap_id, k.tenor, k.value, o.value AS previous,
                 CAST((k.value - o.value) * 10000 AS DECIMAL(28,9)) AS move
          FROM keyed k JOIN days d ON d.swap_id = k.swap_id AND d.value_date = k.value_date
          JOIN keyed o ON o.swap_id = k.swap_id AND o.tenor = k.tenor AND o.value_date = d.last_day),
usual AS (SELECT value_date, swap_id, list_sort(list(move)) AS m FROM moves GROUP BY value_date, swap_id),
excess AS (SELECT moves.*, CAST(move - (m[(len(m) + 1) // 2] + m[len(m) // 2 + 1]) * 0.5 AS DECIMAL(29,10)) AS excess
           FROM moves JOIN usual USING (value_date, swap_id)),
spread AS (SELECT swap_id, (m[(len(m) + 1) // 2] + m[len(m) // 2 + 1]) * 0.5 AS spread
           FROM (SELECT swap_id, list_sort(list(abs(excess))) AS m FROM excess GROUP BY swap_id))
SELECT value_date, swap_id, tenor, value, previous, CAST(excess AS DECIMAL(38,9)) AS excess_bps,
       CAST(spread AS DECIMAL(38,10)) AS spread_bps
FROM excess JOIN spread USING (swap_id) WHERE abs(excess) > 5 * spread"""

SQL = {
    "keep_quote_versions": KEEP_QUOTE_VERSIONS,
    "screen_quote_moves": SCREEN_QUOTE_MOVES,
    "ingest_swap_quotes": INGEST_SWAP_QUOTES,
    "load_quote_lines": LOAD_QUOTE_LINES,
    "quote_file_rejects": QUOTE_FILE_REJECTS,
    "quote_key_violations": QUOTE_KEY_VIOLATIONS,
    "normalize_quotes": NORMALIZE_QUOTES,
    "parse_tickers": PARSE_TICKERS,
    "distinct_quote_lines": DISTINCT_QUOTE_LINES,
    "late_quote_lines": LATE_QUOTE_LINES,
    "upsert_quotes_by_arrival_day": UPSERT_QUOTES_BY_ARRIVAL_DAY,
    "quote_revisions": QUOTE_REVISIONS,
    "quote_tenor_coverage": QUOTE_TENOR_COVERAGE,
    "quote_daily_counts": QUOTE_DAILY_COUNTS,
    "latest_quote_per_tenor": LATEST_QUOTE_PER_TENOR,
    "curves_pending": CURVES_PENDING,
    "first_pending_curves": FIRST_PENDING_CURVES,
    "curve_inputs": CURVE_INPUTS,
    "stale_curves_after_revision": STALE_CURVES_AFTER_REVISION,
}
