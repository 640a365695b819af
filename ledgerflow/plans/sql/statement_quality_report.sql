-- Per export: lines, repeats, balance rows and unparsable values.
WITH raw AS (SELECT file_id, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines FROM statement_lines GROUP BY file_id),
l AS (SELECT DISTINCT * FROM statement_lines),
k AS (SELECT *,
  coalesce(starts_with(replace(lower(lancamento), ' ', ''), 'saldo'), false) AS is_balance,
  trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS _a
  FROM l),
per_file AS (
  SELECT file_id,
    count(*) FILTER (WHERE is_balance) AS n_balance,
    count(*) FILTER (WHERE NOT is_balance) AS n_transactions,
    count(*) FILTER (WHERE valor IS NOT NULL AND NOT coalesce(regexp_full_match(_a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(_a AS DOUBLE) IS NOT NULL, false)) AS n_bad_amount,
    count(*) FILTER (WHERE NOT is_balance AND data IS NOT NULL AND NOT (regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(data, '%d/%m/%Y') IS NOT NULL)) AS n_bad_date,
    count(*) FILTER (WHERE NOT is_balance AND (tipo_lancamento IS NULL OR regexp_full_match(tipo_lancamento, ' *'))) AS n_blank_direction
  FROM k GROUP BY file_id)
SELECT f.file_id,
  CAST(coalesce(raw.n_lines, 0) AS BIGINT) AS n_lines,
  CAST(coalesce(raw.n_rows - raw.n_lines, 0) AS BIGINT) AS n_repeated,
  CAST(coalesce(p.n_balance, 0) AS BIGINT) AS n_balance,
  CAST(coalesce(p.n_transactions, 0) AS BIGINT) AS n_transactions,
  CAST(coalesce(p.n_bad_amount, 0) AS BIGINT) AS n_bad_amount,
  CAST(coalesce(p.n_bad_date, 0) AS BIGINT) AS n_bad_date,
  CAST(coalesce(p.n_blank_direction, 0) AS BIGINT) AS n_blank_direction
FROM statement_files f LEFT JOIN raw USING (file_id) LEFT JOIN per_file p USING (file_id)
