-- Direction per distinct line with empty or all-space values as null.
SELECT DISTINCT file_id, line_no,
  CASE WHEN regexp_full_match(tipo_lancamento, ' *') THEN NULL ELSE tipo_lancamento END AS tipo_lancamento
FROM statement_lines
