-- Amount as decimal(10,2) under both thousands modes.
WITH l AS (SELECT DISTINCT file_id, line_no,
    trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS plain,
    trim(replace(valor, ',', '.'), ' ') AS reference
  FROM statement_lines)
SELECT file_id, line_no,
  CASE WHEN regexp_full_match(plain, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(plain AS DECIMAL(10,2)) END AS amount_plain,
  CASE WHEN regexp_full_match(reference, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(reference AS DECIMAL(10,2)) END AS amount_reference
FROM l
