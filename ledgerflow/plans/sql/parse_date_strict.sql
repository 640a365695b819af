-- Date read as d/M/yyyy; valid when null or parsed.
WITH l AS (SELECT DISTINCT file_id, line_no, data,
  CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS posting_date
  FROM statement_lines)
SELECT file_id, line_no, posting_date, (data IS NULL OR posting_date IS NOT NULL) AS valid FROM l
