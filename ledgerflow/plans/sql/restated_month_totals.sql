-- Totals of each statement month at the end of every calendar month that changed its exports.
WITH l AS (SELECT DISTINCT * FROM statement_lines),
t AS (SELECT file_id, coalesce(starts_with(replace(lower(lancamento), ' ', ''), 'saldo'), false) AS is_balance, CASE WHEN regexp_full_match(trim(replace(replace(valor, '.', ''), ',', '.'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS DECIMAL(20,2)) END AS amount FROM l),
s AS (SELECT file_id, coalesce(sum(amount) FILTER (WHERE NOT is_balance AND amount > 0), 0) AS inflow,
    coalesce(sum(amount) FILTER (WHERE NOT is_balance AND amount < 0), 0) AS outflow FROM t GROUP BY file_id),
e AS (SELECT f.*, s.inflow, s.outflow, (SELECT min(delivered_at) FROM file_deliveries d WHERE d.file_id = f.file_id) AS known_at
  FROM statement_files f JOIN s USING (file_id)),
m AS (SELECT DISTINCT date_trunc('month', known_at)::DATE AS as_of FROM e WHERE known_at IS NOT NULL),
c AS (SELECT as_of, period_start, account_id, file_id, inflow, outflow FROM m JOIN e ON known_at < as_of + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY as_of, account_id, period_start ORDER BY exported_at DESC, file_id DESC) = 1),
a AS (SELECT period_start AS month, as_of, count(*) AS n_exports, sum(inflow)::DECIMAL(20,2) AS inflow_total,
    sum(outflow)::DECIMAL(20,2) AS outflow_total, list(file_id ORDER BY file_id) AS files FROM c GROUP BY ALL)
SELECT month, as_of, n_exports, inflow_total, outflow_total FROM a
QUALIFY files IS DISTINCT FROM lag(files) OVER (PARTITION BY month ORDER BY as_of)
