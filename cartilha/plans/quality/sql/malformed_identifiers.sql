-- Municipality ids with a problem.
WITH uses AS (
    SELECT 'alunos' AS table_name, id_municipio FROM alunos
    UNION ALL SELECT 'municipios', id_municipio FROM municipios
    UNION ALL SELECT 'metas_municipios', id_municipio FROM metas_municipios
)
SELECT table_name, id_municipio,
    CASE WHEN id_municipio IS NULL THEN 'missing' WHEN length(id_municipio) <> 7 THEN 'wrong_length'
        WHEN id_municipio NOT SIMILAR TO '[0-9]+' THEN 'not_digits'
        WHEN sigla_uf IS NULL THEN 'unknown_state' END AS problem,
    count(*) AS row_count
FROM uses LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
WHERE problem IS NOT NULL
GROUP BY ALL
