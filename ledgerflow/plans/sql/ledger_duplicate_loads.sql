-- Loads more than half of whose rows an earlier load of another file name brought.
WITH r AS (SELECT load_id, data, lancamento, detalhes, valor, tipo_lancamento, mes_referencia, count(*) AS n
  FROM ledger_rows SEMI JOIN ledger_loads USING (load_id) GROUP BY ALL),
s AS (SELECT load_id, sum(n) AS n_rows FROM r GROUP BY load_id),
p AS (SELECT l.load_id, e.load_id AS matched, sum(least(l.n, e.n)) AS n_shared
  FROM r l JOIN r e ON l.load_id <> e.load_id AND l.data IS NOT DISTINCT FROM e.data AND l.lancamento IS NOT DISTINCT FROM e.lancamento
    AND l.detalhes IS NOT DISTINCT FROM e.detalhes AND l.valor IS NOT DISTINCT FROM e.valor
    AND l.tipo_lancamento IS NOT DISTINCT FROM e.tipo_lancamento AND l.mes_referencia IS NOT DISTINCT FROM e.mes_referencia
  GROUP BY ALL)
SELECT p.load_id, p.matched AS matched_load_id, s.n_rows::BIGINT AS n_rows, p.n_shared::BIGINT AS n_shared
FROM p JOIN s USING (load_id) JOIN ledger_loads l USING (load_id) JOIN ledger_loads e ON e.load_id = p.matched
WHERE e.file_name <> l.file_name AND (e.loaded_at, e.load_id) < (l.loaded_at, l.load_id) AND 2 * p.n_shared > s.n_rows
QUALIFY row_number() OVER (PARTITION BY p.load_id ORDER BY p.n_shared DESC, e.loaded_at, e.load_id) = 1
