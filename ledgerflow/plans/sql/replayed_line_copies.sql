-- Lines stored more than once, with their number of rows.
SELECT file_id, line_no, CAST(count(*) AS BIGINT) AS n_rows FROM statement_lines GROUP BY ALL HAVING count(*) > 1
