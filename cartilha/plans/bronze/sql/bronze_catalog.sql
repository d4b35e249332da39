-- The columns of each raw table.
WITH sizes (table_name, table_rows) AS (
    SELECT 'alfabetizacao', count(*) FROM alfabetizacao
    UNION ALL SELECT 'municipios', count(*) FROM municipios
    UNION ALL SELECT 'alunos', count(*) FROM alunos
    UNION ALL SELECT 'metas_brasil', count(*) FROM metas_brasil
    UNION ALL SELECT 'metas_uf', count(*) FROM metas_uf
    UNION ALL SELECT 'metas_municipios', count(*) FROM metas_municipios
    UNION ALL SELECT 'dicionario', count(*) FROM dicionario
)
SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(data_type) END AS data_type,
    table_rows,
    CASE WHEN column_name = 'id_municipio' THEN data_type = 'VARCHAR' END AS id_is_text
FROM information_schema.columns JOIN sizes USING (table_name)
