-- Violations of the expectations on three raw tables.
WITH known AS (
    SELECT DISTINCT id_municipio FROM municipios WHERE id_municipio IS NOT NULL
),
violations (table_name, expectation, column_name, unexpected) AS (
    SELECT 'municipios', 'unique', 'key', coalesce(sum(n), 0)
        FROM (SELECT count(*) AS n FROM municipios GROUP BY id_municipio, ano, serie, rede
            HAVING n > 1 AND coalesce(id_municipio, ano::VARCHAR, serie, rede) IS NOT NULL)
    UNION ALL SELECT 'metas_municipios', 'unique', 'key', coalesce(sum(n), 0)
        FROM (SELECT count(*) AS n FROM metas_municipios GROUP BY id_municipio, ano, rede
            HAVING n > 1 AND coalesce(id_municipio, ano::VARCHAR, rede) IS NOT NULL)
    UNION ALL SELECT 'municipios', 'not_null', 'id_municipio', count(*)
        FROM municipios WHERE id_municipio IS NULL
    UNION ALL SELECT 'municipios', 'not_null', 'ano', count(*)
        FROM municipios WHERE ano IS NULL
    UNION ALL SELECT 'metas_municipios', 'not_null', 'id_municipio', count(*)
        FROM metas_municipios WHERE id_municipio IS NULL
    UNION ALL SELECT 'alunos', 'not_null', 'id_municipio', count(*)
        FROM alunos WHERE id_municipio IS NULL
    UNION ALL SELECT 'alunos', 'not_null', 'id_aluno', count(*)
        FROM alunos WHERE id_aluno IS NULL
    UNION ALL SELECT 'metas_municipios', 'in_parent', 'id_municipio', count(id_municipio)
        FROM metas_municipios ANTI JOIN known USING (id_municipio)
    UNION ALL SELECT 'alunos', 'in_parent', 'id_municipio', count(id_municipio)
        FROM alunos ANTI JOIN known USING (id_municipio)
    UNION ALL SELECT 'municipios', 'between', 'taxa_alfabetizacao', count(*)
        FROM municipios WHERE taxa_alfabetizacao NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'alunos', 'between', 'proficiencia', count(*)
        FROM alunos WHERE proficiencia NOT BETWEEN 0 AND 1000
    UNION ALL SELECT 'metas_municipios', 'between', name, value
        FROM (UNPIVOT (
            SELECT count(CASE WHEN COLUMNS('^meta_alfabetizacao_') NOT BETWEEN 0 AND 100 THEN 1 END)
            FROM metas_municipios) ON COLUMNS(*))
),
sizes (table_name, row_count) AS (
    SELECT 'municipios', count(*) FROM municipios
    UNION ALL SELECT 'metas_municipios', count(*) FROM metas_municipios
    UNION ALL SELECT 'alunos', count(*) FROM alunos
)
SELECT table_name, expectation, column_name, row_count, unexpected::BIGINT AS unexpected,
    unexpected = 0 AS success, max(unexpected) OVER (PARTITION BY table_name) = 0 AS table_passed
FROM violations JOIN sizes USING (table_name)
