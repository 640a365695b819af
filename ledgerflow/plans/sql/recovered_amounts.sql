-- The one transaction without a sound amount between two sound balance lines.
WITH l AS (SELECT DISTINCT file_id, line_no, valor, replace(lower(lancamento), ' ', '') AS label,
    coalesce(regexp_full_match(trim(valor, ' '), '-?([0-9]{1,15}|[0-9]{1,3}(\.[0-9]{3}){1,4}),[0-9]{2}'), false) AS sound,
    CASE WHEN regexp_full_match(trim(replace(replace(valor, '.', ''), ',', '.'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS DECIMAL(20,2)) END AS amount
  FROM statement_lines),
b AS (SELECT file_id, line_no, amount, lead(line_no) OVER w AS next_line, lead(amount) OVER w AS next_amount
  FROM l WHERE sound AND label IN ('saldoanterior', 'saldododia', 'saldo') WINDOW w AS (PARTITION BY file_id ORDER BY line_no)),
g AS (SELECT b.file_id, b.line_no AS start, b.next_line, b.amount AS balance, b.next_amount, count(*) AS n,
    coalesce(sum(l.amount) FILTER (WHERE l.sound AND NOT coalesce(starts_with(l.label, 'saldo'), false)), 0) AS others,
    list({'line_no': l.line_no, 'valor': l.valor}) FILTER (WHERE NOT l.sound AND NOT coalesce(starts_with(l.label, 'saldo'), false)) AS bad
  FROM b JOIN l ON l.file_id = b.file_id AND l.line_no > b.line_no AND l.line_no < b.next_line GROUP BY ALL)
SELECT file_id, bad[1].line_no AS line_no, bad[1].valor AS valor, CAST(next_amount - balance - others AS DECIMAL(20,2)) AS amount
FROM g WHERE len(bad) = 1 AND n = next_line - start - 1
