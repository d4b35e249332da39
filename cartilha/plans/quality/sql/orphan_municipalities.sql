-- Municipality ids that no result has.
WITH uses AS (
    SELECT 'alunos' AS table_name, id_municipio, ano FROM alunos
    UNION ALL SELECT 'metas_municipios', id_municipio, ano FROM metas_municipios
)
SELECT table_name, id_municipio, count(*) AS row_count,
    min(ano) AS first_year, max(ano) AS last_year
FROM uses ANTI JOIN municipios USING (id_municipio)
WHERE id_municipio IS NOT NULL
GROUP BY ALL
