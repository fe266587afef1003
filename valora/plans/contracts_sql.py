"""DuckDB SQL stating what the contract and cashflow queries return."""

# Keyed contracts: files with a NULL key or a conflicting key are rejected;
# per key the latest accepted file wins.
KEYED_CONTRACTS = """
fk AS (
  SELECT file_name, contract_no, value_date,
         count(DISTINCT (birth_date, sex, vesting_age, guarantee, pay_period, table_code)) AS n_versions,
         max(received_at) AS received_at
  FROM contract_lines GROUP BY file_name, contract_no, value_date),
acc AS (
  SELECT file_name FROM fk GROUP BY file_name
  HAVING NOT bool_or(contract_no IS NULL OR value_date IS NULL) AND max(n_versions) <= 1),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY contract_no, value_date
                                 ORDER BY received_at DESC, file_name DESC) AS rn
  FROM contract_lines c WHERE file_name IN (SELECT file_name FROM acc)),
keyed AS (
  SELECT contract_no, value_date, birth_date, sex, vesting_age, guarantee, pay_period, table_code
  FROM ranked WHERE rn = 1),
latest AS (SELECT * FROM keyed WHERE value_date = (SELECT max(value_date) FROM keyed))"""

# Cashflows of one snapshot (deferred temporary annuity, Gompertz-Makeham survival):
# {snapshot} names the CTE holding the contracts, {tag} suffixes the CTE names.
FLOWS_TEMPLATE = """
bases{tag} AS (SELECT DISTINCT ON (table_code, sex) * FROM mortality_bases),
shaped{tag} AS (
  SELECT l.contract_no, l.value_date, l.table_code, l.sex, l.guarantee, b.a, b.b, b.c,
         (year(l.value_date) - year(l.birth_date)) * 12 + month(l.value_date) - month(l.birth_date)
           - CASE WHEN day(l.value_date) < day(l.birth_date)
                   AND NOT (l.value_date = last_day(l.value_date) AND l.birth_date = last_day(l.birth_date))
                  THEN 1 ELSE 0 END AS age,
         CAST(trunc(l.vesting_age) AS INTEGER) AS z, l.pay_period
  FROM {snapshot} l JOIN bases{tag} b ON b.table_code = l.table_code AND b.sex = l.sex
  WHERE l.contract_no IS NOT NULL AND l.value_date IS NOT NULL AND l.birth_date IS NOT NULL
    AND l.vesting_age IS NOT NULL AND l.guarantee IS NOT NULL AND l.pay_period IS NOT NULL),
months{tag} AS (
  SELECT *, unnest(generate_series(greatest(0, 12 * z - age), 12 * (z + pay_period) - age - 1)) AS month
  FROM shaped{tag} WHERE 12 * (z + pay_period) - age - 1 >= greatest(0, 12 * z - age)),
flows{tag} AS (
  SELECT contract_no, value_date, table_code, sex, CAST(month AS INTEGER) AS month,
         CAST(guarantee AS DOUBLE) * exp(-a * (month / 12.0) - (b / c) * exp(c * (age / 12.0))
                                         * (exp(c * (month / 12.0)) - 1.0)) AS benefit
  FROM months{tag})"""

LATEST_CASHFLOWS = KEYED_CONTRACTS + "," + FLOWS_TEMPLATE.format(snapshot="latest", tag="")

INGEST_CONTRACTS = "WITH " + KEYED_CONTRACTS + "\nSELECT * FROM keyed"

LOAD_CONTRACT_LINES = """
SELECT DISTINCT file_name, line_no, contract_no, value_date, birth_date, sex, vesting_age, guarantee, pay_period,
       table_code, (contract_no IS NULL OR value_date IS NULL) AS null_key
FROM contract_lines"""

CONTRACT_FILE_REJECTS = """
WITH nn AS (SELECT file_name, count(DISTINCT line_no) AS n_null_key FROM contract_lines
            WHERE contract_no IS NULL OR value_date IS NULL GROUP BY file_name),
nc AS (SELECT file_name, count(*) AS n_conflict FROM (
         SELECT file_name, contract_no, value_date FROM contract_lines
         WHERE contract_no IS NOT NULL AND value_date IS NOT NULL GROUP BY ALL
         HAVING count(DISTINCT (birth_date, sex, vesting_age, guarantee, pay_period, table_code)) > 1)
       GROUP BY file_name)
SELECT coalesce(nn.file_name, nc.file_name) AS file_name, CAST(coalesce(n_null_key, 0) AS BIGINT) AS n_null_key,
       CAST(coalesce(n_conflict, 0) AS BIGINT) AS n_conflict,
       CASE WHEN coalesce(n_null_key, 0) > 0 THEN 'null_key' ELSE 'conflict' END AS reason
FROM nn FULL OUTER JOIN nc ON nn.file_name = nc.file_name"""

CONTRACT_KEY_VIOLATIONS = """
WITH d AS (SELECT DISTINCT file_name, line_no, contract_no, value_date, birth_date, sex, vesting_age, guarantee,
                           pay_period, table_code FROM contract_lines)
SELECT file_name, contract_no, value_date, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT (birth_date, sex, vesting_age, guarantee, pay_period, table_code)) AS BIGINT) AS n_versions
FROM d GROUP BY file_name, contract_no, value_date
HAVING contract_no IS NULL OR value_date IS NULL
    OR count(DISTINCT (birth_date, sex, vesting_age, guarantee, pay_period, table_code)) > 1"""

UPSERT_CONTRACTS_BY_ARRIVAL_DAY = """
WITH d AS (SELECT max(CAST(received_at AS DATE)) AS day FROM contract_lines),
lines AS (SELECT c.*, CAST(received_at AS DATE) = d.day AS is_batch FROM contract_lines c, d
          WHERE CAST(received_at AS DATE) <= d.day),
fk AS (
  SELECT is_batch, file_name, contract_no, value_date,
         count(DISTINCT (birth_date, sex, vesting_age, guarantee, pay_period, table_code)) AS n_versions
  FROM lines GROUP BY is_batch, file_name, contract_no, value_date),
acc AS (
  SELECT is_batch, file_name FROM fk GROUP BY is_batch, file_name
  HAVING NOT bool_or(contract_no IS NULL OR value_date IS NULL) AND max(n_versions) <= 1),
ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY is_batch, contract_no, value_date
                                 ORDER BY received_at DESC, file_name DESC) AS rn
  FROM lines l WHERE (is_batch, file_name) IN (SELECT (is_batch, file_name) FROM acc)),
b AS (SELECT * FROM ranked WHERE rn = 1 AND is_batch),
t AS (SELECT * FROM ranked WHERE rn = 1 AND NOT is_batch)
SELECT contract_no, value_date, birth_date, sex, vesting_age, guarantee, pay_period, table_code FROM b
UNION ALL
SELECT contract_no, value_date, birth_date, sex, vesting_age, guarantee, pay_period, table_code FROM t
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.contract_no = t.contract_no AND b.value_date = t.value_date)"""

LATEST_CONTRACT_SNAPSHOT = "WITH " + KEYED_CONTRACTS + "\nSELECT * FROM latest"

TOP_CONTRACT = "WITH " + KEYED_CONTRACTS + "\nSELECT * FROM latest ORDER BY contract_no DESC LIMIT 1"

CONTRACT_MODEL_INPUTS = "WITH " + KEYED_CONTRACTS + """
SELECT contract_no AS contractNo, strftime(value_date, '%Y-%m-%d') AS valueDate,
       strftime(birth_date, '%Y-%m-%d') AS birthDate, sex, CAST(trunc(vesting_age) AS INTEGER) AS z,
       CAST(guarantee AS DOUBLE) AS guarantee, pay_period AS payPeriod, table_code AS "table"
FROM latest"""

CONTRACT_HISTORY = "WITH " + KEYED_CONTRACTS + "\nSELECT * FROM keyed"

CONTRACT_CHANGES = "WITH " + KEYED_CONTRACTS + """,
d2 AS (SELECT max(value_date) AS d FROM keyed),
d1 AS (SELECT max(value_date) AS d FROM keyed WHERE value_date < (SELECT d FROM d2)),
o AS (SELECT * FROM keyed WHERE value_date = (SELECT d FROM d1)),
n AS (SELECT * FROM keyed WHERE value_date = (SELECT d FROM d2)),
j AS (
  SELECT coalesce(o.contract_no, n.contract_no) AS contract_no,
         CASE WHEN o.contract_no IS NULL THEN 'added'
              WHEN n.contract_no IS NULL THEN 'removed'
              WHEN (o.birth_date, o.sex, o.vesting_age, o.guarantee, o.pay_period, o.table_code)
                   IS DISTINCT FROM (n.birth_date, n.sex, n.vesting_age, n.guarantee, n.pay_period, n.table_code)
              THEN 'changed' END AS change
  FROM o FULL OUTER JOIN n ON o.contract_no = n.contract_no)
SELECT contract_no, change FROM j WHERE change IS NOT NULL AND (SELECT d FROM d1) IS NOT NULL"""

CONTRACTS_WITHOUT_BASIS = "WITH " + KEYED_CONTRACTS + """,
bases AS (SELECT DISTINCT table_code, sex FROM mortality_bases)
SELECT l.contract_no, l.table_code, l.sex,
       CASE WHEN l.birth_date IS NULL OR l.vesting_age IS NULL OR l.guarantee IS NULL THEN 'null_field'
            ELSE 'no_basis' END AS reason
FROM latest l LEFT JOIN bases b ON b.table_code = l.table_code AND b.sex = l.sex
WHERE l.birth_date IS NULL OR l.vesting_age IS NULL OR l.guarantee IS NULL OR b.table_code IS NULL"""

PROJECT_PORTFOLIO_CASHFLOWS = "WITH " + LATEST_CASHFLOWS + """
SELECT contract_no, value_date, month, benefit FROM flows"""

CASHFLOWS_FOR_SNAPSHOT = "WITH " + LATEST_CASHFLOWS + """
SELECT contract_no, month, benefit FROM flows"""

CASHFLOW_TOTALS_BY_MONTH = "WITH " + LATEST_CASHFLOWS + """
SELECT month, sum(benefit) AS total, CAST(count(*) AS BIGINT) AS n_contracts FROM flows GROUP BY month"""

CASHFLOW_TOTALS_BY_BASIS = "WITH " + LATEST_CASHFLOWS + """
SELECT table_code, sex, sum(benefit) AS total, CAST(count(DISTINCT contract_no) AS BIGINT) AS n_contracts,
       max(month) AS last_month
FROM flows GROUP BY table_code, sex"""

PORTFOLIO_PRESENT_VALUE = "WITH " + LATEST_CASHFLOWS + """,
curve AS (SELECT max(projection_id) AS pid FROM curve_headers
          WHERE swap_id = 'NVSW' AND value_date = (SELECT max(value_date) FROM flows)),
prices AS (SELECT DISTINCT month, CAST(price AS DOUBLE) AS price FROM curve_points
           WHERE projection_id = (SELECT pid FROM curve))
SELECT f.contract_no, coalesce(sum(f.benefit * p.price), 0.0) AS pv,
       CAST(count(*) FILTER (WHERE p.price IS NULL) AS BIGINT) AS n_missing
FROM flows f LEFT JOIN prices p ON p.month = f.month
WHERE (SELECT pid FROM curve) IS NOT NULL
GROUP BY f.contract_no"""

CONTRACT_SURVIVAL = """
WITH bases AS (SELECT DISTINCT ON (table_code, sex) * FROM mortality_bases)
SELECT table_code, sex, CAST(age AS INTEGER) AS age, CAST(year AS INTEGER) AS year,
       exp(-a * year - (b / c) * exp(c * age) * (exp(c * year) - 1.0)) AS survival
FROM bases, range(0, 121) t1(age), range(0, 61) t2(year)"""

CASHFLOW_CHANGES_BETWEEN_SNAPSHOTS = "WITH " + KEYED_CONTRACTS + """,
prev AS (SELECT * FROM keyed WHERE value_date = (SELECT max(value_date) FROM keyed
                                                 WHERE value_date < (SELECT max(value_date) FROM keyed))),""" + \
    FLOWS_TEMPLATE.format(snapshot="latest", tag="_new") + "," + FLOWS_TEMPLATE.format(snapshot="prev", tag="_old") + """,
o AS (SELECT contract_no, sum(benefit) AS t FROM flows_old GROUP BY contract_no),
n AS (SELECT contract_no, sum(benefit) AS t FROM flows_new GROUP BY contract_no)
SELECT coalesce(o.contract_no, n.contract_no) AS contract_no, coalesce(o.t, 0.0) AS old_total,
       coalesce(n.t, 0.0) AS new_total, coalesce(n.t, 0.0) - coalesce(o.t, 0.0) AS movement
FROM o FULL OUTER JOIN n ON o.contract_no = n.contract_no
WHERE EXISTS (SELECT 1 FROM prev)"""

SQL = {
    "ingest_contracts": INGEST_CONTRACTS,
    "load_contract_lines": LOAD_CONTRACT_LINES,
    "contract_file_rejects": CONTRACT_FILE_REJECTS,
    "contract_key_violations": CONTRACT_KEY_VIOLATIONS,
    "upsert_contracts_by_arrival_day": UPSERT_CONTRACTS_BY_ARRIVAL_DAY,
    "latest_contract_snapshot": LATEST_CONTRACT_SNAPSHOT,
    "top_contract": TOP_CONTRACT,
    "contract_model_inputs": CONTRACT_MODEL_INPUTS,
    "contract_history": CONTRACT_HISTORY,
    "contract_changes": CONTRACT_CHANGES,
    "contracts_without_basis": CONTRACTS_WITHOUT_BASIS,
}
