-- Date read as dd/MM/yyyy with two-digit day and month.
SELECT DISTINCT file_id, line_no,
  CASE WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS posting_date
FROM statement_lines
