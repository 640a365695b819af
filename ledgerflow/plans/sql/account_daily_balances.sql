-- Balance at the end of every calendar day of each account month's last export.
WITH l AS (SELECT DISTINCT * FROM statement_lines),
f AS (SELECT * FROM statement_files WHERE file_id IN (SELECT file_id FROM l)
  QUALIFY row_number() OVER (PARTITION BY account_id, period_start ORDER BY exported_at DESC, file_id DESC) = 1),
t AS (SELECT file_id, line_no, replace(lower(lancamento), ' ', '') AS label, CASE WHEN regexp_full_match(trim(replace(replace(valor, '.', ''), ',', '.'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS DECIMAL(20,2)) END AS amount,
    CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS posted
  FROM l SEMI JOIN f USING (file_id)),
d AS (SELECT t.file_id, t.line_no, t.label, t.amount,
    max(CASE WHEN NOT coalesce(starts_with(label, 'saldo'), false) AND posted BETWEEN period_start AND period_end THEN posted END)
      OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS day
  FROM t JOIN f USING (file_id)),
r AS (SELECT file_id, day, arg_max(amount, line_no) AS amount FROM d
  WHERE label = 'saldododia' AND day IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
o AS (SELECT file_id, amount AS opening FROM d WHERE label = 'saldoanterior'
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1),
c AS (SELECT file_id, account_id, unnest(generate_series(period_start, period_end, INTERVAL 1 DAY))::DATE AS day FROM f)
SELECT c.account_id, c.day, CAST(coalesce(
    (SELECT arg_max(r.amount, r.day) FROM r WHERE r.file_id = c.file_id AND r.day <= c.day), o.opening) AS DECIMAL(20,2)) AS balance,
  EXISTS (SELECT 1 FROM r WHERE r.file_id = c.file_id AND r.day = c.day) AS reported
FROM c LEFT JOIN o USING (file_id)
