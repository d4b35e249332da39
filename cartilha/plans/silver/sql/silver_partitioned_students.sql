-- Students per year and state.
SELECT ano, sigla_uf, count(*) AS row_count,
    count(*) FILTER (presenca = '1' AND preenchimento_caderno = '1') AS valid_rows
FROM alunos LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
GROUP BY ALL
