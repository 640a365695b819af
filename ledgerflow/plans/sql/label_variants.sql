-- Raw label spellings under each normalised label.
WITH l AS (SELECT DISTINCT file_id, line_no, lancamento FROM statement_lines WHERE lancamento IS NOT NULL)
SELECT lower(nfc_normalize(trim(regexp_replace(lancamento, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), ' '))) AS norm_label,
  lancamento, CAST(count(*) AS BIGINT) AS n_lines
FROM l GROUP BY ALL
