"""DuckDB SQL stating what the curve-store and reconciliation queries return."""

FITTED = "fitted AS (SELECT * FROM curve_headers WHERE NOT starts_with(swap_id, 'EIOPA_'))"

DECODE_REQUEST_PARAMETERS = "WITH " + FITTED + """,
j AS (SELECT projection_id, CAST(json_extract(request_parameters, '$.par_rates') AS DOUBLE[]) AS r,
             CAST(json_extract(request_parameters, '$.par_maturities') AS INTEGER[]) AS m
      FROM fitted WHERE json_valid(request_parameters)),
e AS (SELECT projection_id, r, m, unnest(range(1, least(len(r), len(m)) + 1)) AS pos FROM j
      WHERE r IS NOT NULL AND m IS NOT NULL)
SELECT projection_id, CAST(pos AS INTEGER) AS position, m[pos] AS tenor, r[pos] AS par_rate FROM e"""

LATEST_FITTED_CURVES = "WITH " + FITTED + """
SELECT value_date, swap_id, max(projection_id) AS projection_id, CAST(count(*) AS BIGINT) AS n_fits
FROM fitted GROUP BY value_date, swap_id"""

CURVE_POINT_GAPS = """
WITH h AS (SELECT projection_id, NOT starts_with(swap_id, 'EIOPA_') AS fitted FROM curve_headers),
pts AS (SELECT DISTINCT projection_id, month, maturity, spot_value FROM curve_points),
per AS (
  SELECT p.projection_id, count(DISTINCT p.month) AS n_points,
         count(DISTINCT p.month) FILTER (WHERE CASE WHEN h.fitted THEN p.month BETWEEN 0 AND 1800
                                                    ELSE p.month BETWEEN 12 AND 1800 AND p.month % 12 = 0 END)
           AS n_present,
         count(*) FILTER (WHERE p.spot_value IS NULL AND p.month <> 0) AS n_null_spot
  FROM pts p JOIN h USING (projection_id) GROUP BY p.projection_id),
o AS (
  SELECT h.projection_id, CAST(coalesce(n_points, 0) AS BIGINT) AS n_points,
         CAST(CASE WHEN h.fitted THEN 1801 ELSE 150 END - coalesce(n_present, 0) AS BIGINT) AS n_missing,
         CAST(coalesce(n_points, 0) - coalesce(n_present, 0) AS BIGINT) AS n_extra,
         CAST(coalesce(n_null_spot, 0) AS BIGINT) AS n_null_spot
  FROM h LEFT JOIN per USING (projection_id))
SELECT * FROM o WHERE n_missing > 0 OR n_extra > 0"""

ORPHAN_CURVE_POINTS = """
SELECT projection_id, CAST(count(*) AS BIGINT) AS n_points, max(month) AS max_month FROM curve_points
WHERE projection_id NOT IN (SELECT projection_id FROM curve_headers) GROUP BY projection_id"""

CURVE_KEY_VIOLATIONS = """
SELECT 'point_repeat' AS kind, projection_id, maturity, CAST(count(*) AS BIGINT) AS n FROM curve_points
GROUP BY projection_id, maturity HAVING count(*) > 1
UNION ALL
SELECT 'null_alpha', projection_id, CAST(NULL AS DOUBLE), CAST(1 AS BIGINT) FROM curve_headers WHERE alpha IS NULL"""

CURVE_REPRICE_CHECK = "WITH " + FITTED + """,
j AS (SELECT projection_id, swap_id, CAST(json_extract(request_parameters, '$.par_rates') AS DOUBLE[]) AS r,
             CAST(json_extract(request_parameters, '$.par_maturities') AS INTEGER[]) AS m
      FROM fitted WHERE json_valid(request_parameters)),
inp AS (SELECT projection_id, swap_id, m[pos] AS tenor, r[pos] AS par_rate
        FROM (SELECT *, unnest(range(1, least(len(r), len(m)) + 1)) AS pos FROM j
              WHERE r IS NOT NULL AND m IS NOT NULL)),
yearly AS (SELECT DISTINCT projection_id, CAST(month / 12 AS INTEGER) AS year, CAST(price AS DOUBLE) AS p
           FROM curve_points WHERE month % 12 = 0 AND month > 0 AND price IS NOT NULL
             AND projection_id IN (SELECT projection_id FROM fitted)),
ann AS (SELECT projection_id, year, p,
               sum(p) OVER (PARTITION BY projection_id ORDER BY year ROWS UNBOUNDED PRECEDING) AS annuity,
               count(*) OVER (PARTITION BY projection_id ORDER BY year ROWS UNBOUNDED PRECEDING) AS n_years
        FROM yearly)
SELECT i.projection_id, i.tenor, i.par_rate - coalesce(s.cra_bps, 10.0) / 10000.0 AS quoted,
       (1.0 - a.p) / a.annuity AS implied,
       ((1.0 - a.p) / a.annuity - (i.par_rate - coalesce(s.cra_bps, 10.0) / 10000.0)) * 10000.0 AS error_bps
FROM inp i LEFT JOIN curve_settings s ON s.swap_id = i.swap_id
JOIN ann a ON a.projection_id = i.projection_id AND a.year = i.tenor
WHERE a.n_years = i.tenor"""

CURVE_SPOT_HISTORY = "WITH " + FITTED + """,
newest AS (SELECT value_date, swap_id, max(projection_id) AS projection_id FROM fitted GROUP BY ALL)
SELECT DISTINCT n.value_date, n.swap_id, p.month, p.spot_value FROM newest n
JOIN curve_points p ON p.projection_id = n.projection_id WHERE p.month IN (12, 60, 120, 240, 600)"""

PUBLISHED_SPOT_HISTORY = """
WITH newest AS (SELECT value_date, swap_id, max(projection_id) AS projection_id FROM curve_headers
                WHERE starts_with(swap_id, 'EIOPA_') GROUP BY ALL)
SELECT DISTINCT n.value_date, n.swap_id, p.month, p.spot_value FROM newest n
JOIN curve_points p ON p.projection_id = n.projection_id WHERE p.month IN (12, 60, 120, 240, 600)"""

# Pairs, residuals and verdicts of the reconciliation.
RECONCILE = FITTED + """,
pairs AS (
  SELECT f.value_date, f.swap_id, max(f.projection_id) AS fitted_id, s.published_id AS pub_swap_id
  FROM fitted f JOIN curve_settings s ON s.swap_id = f.swap_id GROUP BY f.value_date, f.swap_id, s.published_id),
paired AS (
  SELECT p.value_date, p.swap_id, p.fitted_id, max(h.projection_id) AS published_id
  FROM pairs p JOIN curve_headers h ON h.swap_id = p.pub_swap_id AND h.value_date = p.value_date
  GROUP BY p.value_date, p.swap_id, p.fitted_id),
pts AS (SELECT DISTINCT projection_id, month, spot_value FROM curve_points),
residuals AS (
  SELECT x.fitted_id, x.published_id, x.swap_id, x.value_date, f.month,
         CAST((f.spot_value - p.spot_value) * 10000 AS DECIMAL(38,8)) AS residual_bps
  FROM paired x JOIN pts f ON f.projection_id = x.fitted_id
  JOIN pts p ON p.projection_id = x.published_id AND p.month = f.month),
per AS (
  SELECT fitted_id, count(*) AS n_shared, count(*) FILTER (WHERE abs(residual_bps) > 1.2) AS n_over,
         max(abs(residual_bps)) AS max_abs_bps, bool_and(coalesce(abs(residual_bps) <= 1.2, false)) AS all_ok
  FROM residuals GROUP BY fitted_id),
verdicts AS (
  SELECT x.fitted_id, x.published_id, x.swap_id, x.value_date, CAST(coalesce(n_shared, 0) AS BIGINT) AS n_shared,
         CAST(coalesce(n_over, 0) AS BIGINT) AS n_over, CAST(max_abs_bps AS DECIMAL(38,8)) AS max_abs_bps,
         CASE WHEN coalesce(n_shared, 0) = 0 THEN 'NO_OVERLAP' WHEN all_ok THEN 'PASSED' ELSE 'FAILED' END AS verdict
  FROM paired x LEFT JOIN per USING (fitted_id))"""

PAIR_CURVES = "WITH " + RECONCILE + "\nSELECT value_date, swap_id, fitted_id, published_id FROM paired"

CURVE_RESIDUALS = "WITH " + RECONCILE + "\nSELECT fitted_id, published_id, month, residual_bps FROM residuals"

CURVE_VERDICTS = "WITH " + RECONCILE + """
SELECT fitted_id, published_id, n_shared, n_over, max_abs_bps, verdict FROM verdicts"""

RECONCILE_PUBLISHED_CURVES = "WITH " + RECONCILE + """
SELECT fitted_id, published_id, value_date, n_shared, n_over, max_abs_bps, verdict FROM verdicts"""

WRITE_RESIDUALS = "WITH " + RECONCILE + """,
r AS (SELECT published_id AS projection_id, month, max(residual_bps) AS residual_bps FROM residuals GROUP BY ALL)
SELECT c.projection_id, c.month, c.maturity, c.spot_value, c.price, r.residual_bps
FROM curve_points c LEFT JOIN r ON r.projection_id = c.projection_id AND r.month = c.month"""

WRITE_VERDICTS = "WITH " + RECONCILE + """
SELECT h.projection_id, h.value_date, h.swap_id,
       CASE WHEN v.verdict IN ('PASSED', 'FAILED') THEN v.verdict ELSE h.verified_by END AS verified_by
FROM curve_headers h LEFT JOIN verdicts v ON v.fitted_id = h.projection_id"""

CURVES_WITHOUT_PUBLISHED = "WITH " + FITTED + """
SELECT f.projection_id, f.value_date, f.swap_id FROM fitted f JOIN curve_settings s ON s.swap_id = f.swap_id
WHERE NOT EXISTS (SELECT 1 FROM curve_headers h WHERE h.swap_id = s.published_id AND h.value_date = f.value_date)"""

RECONCILE_ALL_DATES_HISTORY = "WITH " + RECONCILE + """
SELECT swap_id, CAST(year(value_date) AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE verdict = 'PASSED') AS BIGINT) AS n_passed,
       CAST(count(*) FILTER (WHERE verdict = 'FAILED') AS BIGINT) AS n_failed,
       CAST(count(*) FILTER (WHERE verdict = 'NO_OVERLAP') AS BIGINT) AS n_no_overlap,
       max(max_abs_bps) AS worst_bps
FROM verdicts GROUP BY ALL"""

SQL = {
    "decode_request_parameters": DECODE_REQUEST_PARAMETERS,
    "latest_fitted_curves": LATEST_FITTED_CURVES,
    "curve_point_gaps": CURVE_POINT_GAPS,
    "orphan_curve_points": ORPHAN_CURVE_POINTS,
    "curve_key_violations": CURVE_KEY_VIOLATIONS,
    "curve_reprice_check": CURVE_REPRICE_CHECK,
    "curve_spot_history": CURVE_SPOT_HISTORY,
    "published_spot_history": PUBLISHED_SPOT_HISTORY,
}
