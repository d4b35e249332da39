-- The plain and the proper literacy rate.
SELECT coalesce(ano::VARCHAR, 'all') AS period, count(*) AS row_count,
    count(*) FILTER (valid) AS valid_rows,
    100 * count(*) FILTER (alfabetizado = '1') / nullif(count(*), 0) AS naive_rate,
    100 * coalesce(sum(peso_aluno) FILTER (valid AND alfabetizado = '1'), 0)
        / nullif(sum(peso_aluno) FILTER (valid), 0) AS weighted_rate,
    weighted_rate - naive_rate AS gap
FROM (SELECT *, presenca = '1' AND preenchimento_caderno = '1' AS valid FROM alunos)
GROUP BY ROLLUP (ano)
HAVING ano IS NOT NULL OR grouping(ano) = 1
