-- Transactions dated outside their statement's month.
WITH l AS (SELECT DISTINCT * FROM statement_lines),
t AS (
  SELECT *, trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS _a,
    replace(lower(lancamento), ' ', '') AS compact,
    coalesce(starts_with(replace(lower(lancamento), ' ', ''), 'saldo'), false) AS is_balance
  FROM l),
p AS (
  SELECT *, CASE WHEN regexp_full_match(_a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(_a AS DECIMAL(20,2)) END AS amount
  FROM t),
tx AS (SELECT * FROM p WHERE NOT is_balance)
, d AS (
  SELECT file_id, line_no,
    CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS posting_date
  FROM tx)
SELECT d.file_id, d.line_no, d.posting_date,
  CAST(CASE WHEN d.posting_date < f.period_start THEN date_diff('day', d.posting_date, f.period_start)
            ELSE date_diff('day', f.period_end, d.posting_date) END AS INTEGER) AS days_outside
FROM d JOIN statement_files f USING (file_id)
WHERE d.posting_date < f.period_start OR d.posting_date > f.period_end
