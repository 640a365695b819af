-- Unbroken runs of three calendar months or more in which an account paid a counterparty.
WITH l AS (SELECT DISTINCT * FROM statement_lines
  WHERE NOT coalesce(starts_with(replace(lower(lancamento), ' ', ''), 'saldo'), false)),
p AS (SELECT f.account_id, date_trunc('month', f.period_start)::DATE AS month,
    CASE WHEN regexp_full_match(trim(replace(replace(valor, '.', ''), ',', '.'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS DECIMAL(20,2)) END AS amount,
    upper(nfc_normalize(nullif(trim(regexp_replace(regexp_replace(detalhes, '^[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2} ', ''),
      '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), ' '), ''))) AS counterparty
  FROM l JOIN statement_files f USING (file_id)),
m AS (SELECT account_id, counterparty, month, count(*) AS n, sum(-amount) AS outflow
  FROM p WHERE amount < 0 AND counterparty IS NOT NULL GROUP BY ALL),
starts AS (SELECT *, coalesce(lag(month) OVER w + INTERVAL 1 MONTH <> month, true) AS is_first FROM m
  WINDOW w AS (PARTITION BY account_id, counterparty ORDER BY month)),
runs AS (SELECT *, sum(is_first::INT) OVER (PARTITION BY account_id, counterparty ORDER BY month) AS run FROM starts)
SELECT account_id, counterparty, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS n_months,
  sum(n)::BIGINT AS n_payments, sum(outflow)::DECIMAL(20,2) AS outflow
FROM runs GROUP BY account_id, counterparty, run HAVING count(*) >= 3
