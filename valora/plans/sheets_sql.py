"""DuckDB SQL stating what the published-sheet and ledger queries return."""

# Cells of every sheet line with the sheet's header information per region.
SHEET_CELLS = """
lines AS (SELECT DISTINCT file_name, line_no, line, received_at FROM sheet_lines),
parts AS (SELECT file_name, line_no, received_at, string_split(line, ';') AS f FROM lines),
cells AS (
  SELECT file_name, line_no, received_at, f[2] AS label, CAST(r AS INTEGER) AS region, f[r + 2] AS value
  FROM parts, range(1, 56) t(r)),
menu AS (SELECT file_name, min(line_no) AS main_line FROM cells WHERE trim(label) = 'Main menu' GROUP BY file_name),
heads AS (
  SELECT c.file_name, c.region,
         max(CASE WHEN c.line_no = m.main_line + 1 THEN trim(c.value) END) AS identifier,
         max(CASE WHEN c.line_no = m.main_line THEN c.value END) AS region_name,
         max(CASE WHEN trim(c.label) = 'alpha' THEN c.value END) AS alpha_cell
  FROM cells c JOIN menu m USING (file_name) GROUP BY c.file_name, c.region),
curves AS (
  SELECT file_name, region, region_name, identifier,
         'EIOPA_' || split_part(identifier, '_', 1) AS swap_id,
         CAST(try_strptime(split_part(identifier, '_', 2) || '_' || split_part(identifier, '_', 3) || '_'
                           || split_part(identifier, '_', 4), '%d_%m_%Y') AS DATE) AS value_date,
         CASE WHEN length(identifier) - length(replace(identifier, '_', '')) >= 4
              THEN regexp_extract(identifier, '^(?:[^_]*_){4}(.*)$', 1) END AS parameters,
         TRY_CAST(trim(alpha_cell) AS DECIMAL(20,12)) AS alpha
  FROM heads WHERE identifier IS NOT NULL AND identifier <> ''),
received AS (SELECT file_name, max(received_at) AS received_at FROM lines GROUP BY file_name),
points AS (
  SELECT c.file_name, k.swap_id, k.value_date, CAST(trim(c.label) AS INTEGER) * 12 AS month,
         CAST(CAST(trim(c.label) AS INTEGER) AS DOUBLE) AS maturity,
         TRY_CAST(trim(c.value) AS DECIMAL(20,12)) AS spot_value
  FROM cells c JOIN curves k USING (file_name, region)
  WHERE regexp_full_match(trim(c.label), '[0-9]{1,3}') AND CAST(trim(c.label) AS INTEGER) BETWEEN 1 AND 150),
latest AS (
  SELECT value_date, swap_id, file_name FROM (
    SELECT k.value_date, k.swap_id, k.file_name,
           row_number() OVER (PARTITION BY k.value_date, k.swap_id
                              ORDER BY r.received_at DESC, k.file_name DESC) AS rn
    FROM curves k JOIN received r USING (file_name)) WHERE rn = 1)"""

SHEET_CELLS_QUERY = "WITH " + SHEET_CELLS + "\nSELECT file_name, line_no, region, label, value FROM cells"

SHEET_HEADERS = "WITH " + SHEET_CELLS + """
SELECT file_name, region, region_name, swap_id, value_date, parameters, alpha FROM curves"""

SHEET_POINTS = "WITH " + SHEET_CELLS + """
SELECT file_name, swap_id, value_date, month, maturity, spot_value FROM points"""

PUBLISHED_CURVE_FOR_REGIONS = "WITH " + SHEET_CELLS + """
SELECT p.value_date, p.swap_id, p.month, p.spot_value FROM points p JOIN latest l USING (value_date, swap_id, file_name)
WHERE p.swap_id IN ('EIOPA_NV')"""

PUBLISHED_CURVE_MATCH = "WITH " + SHEET_CELLS + """,
stored AS (SELECT value_date, swap_id, max(projection_id) AS projection_id FROM curve_headers GROUP BY ALL)
SELECT l.value_date, l.swap_id, s.projection_id,
       CASE WHEN s.projection_id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM (SELECT DISTINCT value_date, swap_id FROM latest) l LEFT JOIN stored s USING (value_date, swap_id)"""

ASSIGN_PROJECTION_IDS = "WITH " + SHEET_CELLS + """,
new AS (SELECT DISTINCT value_date, swap_id FROM latest l
        WHERE NOT EXISTS (SELECT 1 FROM curve_headers h WHERE h.value_date = l.value_date AND h.swap_id = l.swap_id))
SELECT value_date, swap_id,
       CAST((SELECT coalesce(max(projection_id), -1) FROM curve_headers)
            + row_number() OVER (ORDER BY value_date NULLS FIRST, swap_id NULLS FIRST) AS BIGINT) AS projection_id
FROM new"""

SHEET_REVISION_CHANGES = "WITH " + SHEET_CELLS + """,
seq AS (
  SELECT k.value_date, k.swap_id, k.file_name,
         lag(k.file_name) OVER (PARTITION BY k.value_date, k.swap_id ORDER BY r.received_at, k.file_name) AS old_file
  FROM curves k JOIN received r USING (file_name)),
pairs AS (SELECT * FROM seq WHERE old_file IS NOT NULL),
nw AS (SELECT x.value_date, x.swap_id, x.old_file, x.file_name AS new_file, p.month, p.spot_value AS new_spot
       FROM pairs x JOIN points p ON p.file_name = x.file_name AND p.swap_id = x.swap_id
         AND p.value_date IS NOT DISTINCT FROM x.value_date),
od AS (SELECT x.value_date, x.swap_id, x.old_file, x.file_name AS new_file, p.month, p.spot_value AS old_spot
       FROM pairs x JOIN points p ON p.file_name = x.old_file AND p.swap_id = x.swap_id
         AND p.value_date IS NOT DISTINCT FROM x.value_date),
j AS (SELECT coalesce(nw.value_date, od.value_date) AS value_date, coalesce(nw.swap_id, od.swap_id) AS swap_id,
             coalesce(nw.month, od.month) AS month, coalesce(nw.old_file, od.old_file) AS old_file,
             coalesce(nw.new_file, od.new_file) AS new_file, od.old_spot, nw.new_spot
      FROM nw FULL OUTER JOIN od ON nw.value_date = od.value_date AND nw.swap_id = od.swap_id
        AND nw.old_file = od.old_file AND nw.new_file = od.new_file AND nw.month = od.month)
SELECT value_date, swap_id, month, old_file, new_file, old_spot, new_spot,
       CAST((new_spot - old_spot) * 10000 AS DECIMAL(38,8)) AS diff_bps
FROM j WHERE old_spot IS DISTINCT FROM new_spot"""

PUBLISHED_PARAMETERS_BASE = SHEET_CELLS + """,
params AS (
  SELECT k.file_name, k.value_date, k.swap_id,
         max(TRY_CAST(trim(c.value) AS INTEGER)) FILTER (WHERE trim(c.label) = 'Coupon_freq') AS coupon_freq,
         max(TRY_CAST(trim(c.value) AS INTEGER)) FILTER (WHERE trim(c.label) = 'LLP') AS llp,
         max(TRY_CAST(trim(c.value) AS INTEGER)) FILTER (WHERE trim(c.label) = 'Convergence') AS convergence,
         max(TRY_CAST(trim(c.value) AS DOUBLE)) FILTER (WHERE trim(c.label) = 'UFR') AS ufr_pct,
         max(TRY_CAST(trim(c.value) AS DOUBLE)) FILTER (WHERE trim(c.label) = 'CRA') AS cra_bps
  FROM curves k JOIN cells c USING (file_name, region) GROUP BY k.file_name, k.region, k.value_date, k.swap_id),
latest_params AS (
  SELECT p.value_date, p.swap_id, coupon_freq, llp, convergence, ufr_pct, cra_bps
  FROM params p JOIN latest l USING (value_date, swap_id, file_name))"""

PUBLISHED_PARAMETERS = "WITH " + PUBLISHED_PARAMETERS_BASE + "\nSELECT * FROM latest_params"

PUBLISHED_VS_SETTINGS = "WITH " + PUBLISHED_PARAMETERS_BASE + """
SELECT p.value_date, p.swap_id, s.swap_id AS quote_id, p.llp, p.convergence, p.ufr_pct, p.cra_bps
FROM latest_params p JOIN curve_settings s ON s.published_id = p.swap_id
WHERE p.llp IS DISTINCT FROM s.llp OR p.convergence IS DISTINCT FROM s.convergence
   OR p.ufr_pct IS DISTINCT FROM s.ufr_pct OR p.cra_bps IS DISTINCT FROM s.cra_bps"""

INGEST_PUBLISHED_CURVES = "WITH " + SHEET_CELLS + """,
lc AS (SELECT k.* FROM curves k JOIN latest l USING (value_date, swap_id, file_name)),
stored AS (SELECT value_date, swap_id, max(projection_id) AS projection_id FROM curve_headers GROUP BY ALL),
ids AS (
  SELECT l.value_date, l.swap_id,
         coalesce(s.projection_id,
                  (SELECT coalesce(max(projection_id), -1) FROM curve_headers)
                  + row_number() OVER (PARTITION BY s.projection_id IS NULL
                                       ORDER BY l.value_date NULLS FIRST, l.swap_id NULLS FIRST)) AS projection_id
  FROM (SELECT DISTINCT value_date, swap_id FROM lc) l LEFT JOIN stored s USING (value_date, swap_id))
SELECT CAST(i.projection_id AS BIGINT) AS projection_id, k.value_date, k.swap_id, k.alpha,
       k.parameters AS request_parameters, p.month, p.spot_value
FROM lc k JOIN ids i USING (value_date, swap_id) JOIN points p USING (file_name, swap_id, value_date)"""

STREAM_RATE_SHEETS = "WITH " + SHEET_CELLS + """
SELECT p.value_date, p.swap_id, p.month, k.alpha, p.spot_value
FROM points p JOIN latest l USING (value_date, swap_id, file_name) JOIN curves k USING (file_name, swap_id, value_date)"""

SQL = {
}
