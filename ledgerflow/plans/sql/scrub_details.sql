-- Details reduced to letters in fixed code-point ranges and whitespace, lower-cased.
SELECT DISTINCT file_id, line_no,
  lower(regexp_replace(detalhes, '[^a-zA-Z\x{E1}-\x{FA}\x{C1}-\x{DA}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]', '', 'g')) AS details
FROM statement_lines
