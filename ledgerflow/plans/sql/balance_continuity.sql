-- Opening balance of each statement month against the previous month's closing.
WITH l AS (SELECT DISTINCT file_id, line_no, lancamento, valor FROM statement_lines),
p AS (SELECT file_id, line_no, replace(lower(lancamento), ' ', '') AS compact,
  CASE WHEN regexp_full_match(trim(replace(replace(valor, '.', ''), ',', '.'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS DECIMAL(20,2)) END AS amount
  FROM l),
per_file AS (SELECT file_id,
    arg_min(amount, line_no) FILTER (WHERE compact = 'saldoanterior') AS opening,
    arg_min(amount, line_no) FILTER (WHERE compact = 'saldo') AS closing
  FROM p GROUP BY file_id),
latest AS (SELECT * FROM (
    SELECT file_id, account_id, period_start AS month,
      row_number() OVER (PARTITION BY account_id, period_start ORDER BY exported_at DESC, file_id DESC) AS r
    FROM statement_files) WHERE r = 1),
m AS (SELECT latest.account_id, latest.month, per_file.opening, per_file.closing
  FROM latest LEFT JOIN per_file USING (file_id))
SELECT cur.account_id, cur.month,
  CAST(prev.closing AS DECIMAL(20,2)) AS previous_closing,
  CAST(cur.opening AS DECIMAL(20,2)) AS opening,
  CAST(cur.opening - prev.closing AS DECIMAL(20,2)) AS difference,
  cur.opening - prev.closing = 0 AS continuous
FROM m cur JOIN m prev ON prev.account_id = cur.account_id AND prev.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
