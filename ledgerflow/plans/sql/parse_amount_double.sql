-- Amount as double with thousands dots removed.
WITH l AS (SELECT DISTINCT file_id, line_no, trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS t FROM statement_lines)
SELECT file_id, line_no,
  CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS amount
FROM l
