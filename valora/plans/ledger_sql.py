"""DuckDB SQL stating what the file ledger returns."""

from valora.plans.quotes_sql import PARSED_QUOTES

INGEST_FILE_LEDGER = "WITH " + PARSED_QUOTES + r""",
qfk AS (
  SELECT file_name, bool_or(bad) AS any_bad, min(value) AS vmin, max(value) AS vmax
  FROM pq GROUP BY file_name, value_date, curve_id, tenor),
qacc AS (
  SELECT file_name FROM qfk GROUP BY file_name
  HAVING NOT bool_or(any_bad) AND NOT bool_or(coalesce(vmin <> vmax, false))),
cfk AS (
  SELECT file_name, contract_no, value_date,
         count(DISTINCT (birth_date, sex, vesting_age, guarantee, pay_period, table_code)) AS n_versions
  FROM contract_lines GROUP BY file_name, contract_no, value_date),
cacc AS (
  SELECT file_name FROM cfk GROUP BY file_name
  HAVING NOT bool_or(contract_no IS NULL OR value_date IS NULL) AND max(n_versions) <= 1)
SELECT file_name, 'quotes' AS kind, max(received_at) AS received_at, CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines,
       file_name IN (SELECT file_name FROM qacc) AS accepted,
       NULLIF(regexp_extract(file_name, '(\d{4}_\d{2}_\d{2}_\d{6})', 1), '') AS archive_label
FROM quote_lines GROUP BY file_name
UNION ALL
SELECT file_name, 'contracts', max(received_at), CAST(count(DISTINCT line_no) AS BIGINT),
       file_name IN (SELECT file_name FROM cacc),
       NULLIF(replace(regexp_extract(file_name, '(\d{4}_\d{2}_\d{2})', 1), '_', '-'), '')
FROM contract_lines GROUP BY file_name
UNION ALL
SELECT file_name, 'sheet', max(received_at), CAST(count(DISTINCT line_no) AS BIGINT),
       bool_or(coalesce(trim(string_split(line, ';')[2]) = 'Main menu', false)),
       NULLIF(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '')
FROM sheet_lines GROUP BY file_name"""

SQL = {}
