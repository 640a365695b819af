-- Payments over ten times the median of five or more that the account made to the counterparty in earlier months.
WITH l AS (SELECT DISTINCT * FROM statement_lines
  WHERE NOT coalesce(starts_with(replace(lower(lancamento), ' ', ''), 'saldo'), false)),
p AS (SELECT file_id, line_no, f.account_id, date_trunc('month', f.period_start)::DATE AS month,
    CASE WHEN regexp_full_match(trim(replace(replace(valor, '.', ''), ',', '.'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS DECIMAL(20,2)) END AS amount,
    upper(nfc_normalize(nullif(trim(regexp_replace(regexp_replace(detalhes, '^[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2} ', ''),
      '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), ' '), ''))) AS counterparty
  FROM l JOIN statement_files f USING (file_id)),
q AS (SELECT file_id, line_no, account_id, counterparty, month, -amount AS outflow FROM p WHERE amount < 0 AND counterparty IS NOT NULL),
m AS (SELECT DISTINCT account_id, counterparty, month FROM q),
u AS (SELECT m.account_id, m.counterparty, m.month, quantile_disc(e.outflow, 0.5) AS usual, count(*) AS n_earlier
  FROM m JOIN q e ON e.account_id = m.account_id AND e.counterparty = m.counterparty AND e.month < m.month GROUP BY ALL)
SELECT file_id, line_no, account_id, counterparty, outflow::DECIMAL(20,2) AS outflow, usual::DECIMAL(20,2) AS usual, n_earlier
FROM q JOIN u USING (account_id, counterparty, month) WHERE n_earlier >= 5 AND outflow > 10 * usual
