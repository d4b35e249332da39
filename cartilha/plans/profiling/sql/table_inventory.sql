-- Size, repeats and entities of each raw table.
WITH counted (table_name, row_count, distinct_rows, distinct_entities) AS (
    SELECT 'alfabetizacao', count(*), count(DISTINCT t), count(DISTINCT sigla_uf)
        FROM alfabetizacao t
    UNION ALL SELECT 'municipios', count(*), count(DISTINCT t), count(DISTINCT id_municipio)
        FROM municipios t
    UNION ALL SELECT 'alunos', count(*), count(DISTINCT t), count(DISTINCT id_aluno)
        FROM alunos t
    UNION ALL SELECT 'metas_brasil', count(*), count(DISTINCT t), NULL
        FROM metas_brasil t
    UNION ALL SELECT 'metas_uf', count(*), count(DISTINCT t), count(DISTINCT sigla_uf)
        FROM metas_uf t
    UNION ALL SELECT 'metas_municipios', count(*), count(DISTINCT t), count(DISTINCT id_municipio)
        FROM metas_municipios t
    UNION ALL SELECT 'dicionario', count(*), count(DISTINCT t), NULL
        FROM dicionario t
)
SELECT table_name, row_count, count(*)::INTEGER AS column_count,
    row_count - distinct_rows AS duplicate_rows, distinct_entities
FROM counted JOIN information_schema.columns USING (table_name)
GROUP BY ALL
