-- Portuguese month name of the strictly parsed date.
WITH l AS (SELECT DISTINCT file_id, line_no,
  CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS posting_date
  FROM statement_lines)
SELECT file_id, line_no, posting_date,
  (['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'])[month(posting_date)] AS mes_referencia
FROM l
