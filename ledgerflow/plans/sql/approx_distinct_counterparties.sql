-- Exact distinct counterparties per account and statement month (the job estimates them).
WITH l AS (SELECT DISTINCT * FROM statement_lines),
tx AS (SELECT * FROM l WHERE NOT coalesce(starts_with(replace(lower(lancamento), ' ', ''), 'saldo'), false)),
c AS (SELECT file_id,
  upper(nfc_normalize(nullif(trim(regexp_replace(regexp_replace(detalhes, '^[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2} ', ''),
        '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), ' '), ''))) AS counterparty FROM tx)
SELECT f.account_id, f.period_start AS month, CAST(count(DISTINCT counterparty) AS BIGINT) AS n_counterparties
FROM c JOIN statement_files f USING (file_id) GROUP BY ALL
