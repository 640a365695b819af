-- Per statement month, silver amounts lost or changed by the comma-only rule.
WITH l AS (SELECT DISTINCT * FROM statement_lines
  WHERE tipo_lancamento IS NOT NULL AND NOT regexp_full_match(tipo_lancamento, ' *')),
k AS (SELECT file_id,
  trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS plain_t, trim(replace(valor, ',', '.'), ' ') AS ref_t FROM l),
a AS (SELECT file_id,
  CASE WHEN regexp_full_match(plain_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(plain_t AS DECIMAL(10,2)) END AS plain,
  CASE WHEN regexp_full_match(ref_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(ref_t AS DECIMAL(10,2)) END AS reference
  FROM k)
SELECT f.period_start AS month,
  CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE plain IS NOT NULL AND reference IS NULL) AS BIGINT) AS n_lost,
  CAST(count(*) FILTER (WHERE plain IS NOT NULL AND reference IS NOT NULL AND plain <> reference) AS BIGINT) AS n_changed,
  CAST(coalesce(sum(plain) FILTER (WHERE plain IS NOT NULL AND reference IS NULL), 0) AS DECIMAL(20,2)) AS lost_total
FROM a JOIN statement_files f USING (file_id) GROUP BY f.period_start
