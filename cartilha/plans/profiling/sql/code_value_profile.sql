-- The values of coded columns with their shares.
WITH cells (table_name, column_name, code_value) AS (
    SELECT 'alfabetizacao', * FROM (UNPIVOT (
        SELECT ano::VARCHAR AS ano, rede FROM alfabetizacao
    ) ON COLUMNS(*))
    UNION ALL SELECT 'municipios', * FROM (UNPIVOT (
        SELECT ano::VARCHAR AS ano, rede FROM municipios
    ) ON COLUMNS(*))
    UNION ALL SELECT 'alunos', * FROM (UNPIVOT (
        SELECT ano::VARCHAR AS ano, rede, presenca, preenchimento_caderno, alfabetizado FROM alunos
    ) ON COLUMNS(*))
    UNION ALL SELECT 'metas_brasil', * FROM (UNPIVOT (
        SELECT ano::VARCHAR AS ano, rede FROM metas_brasil
    ) ON COLUMNS(*))
    UNION ALL SELECT 'metas_uf', * FROM (UNPIVOT (
        SELECT ano::VARCHAR AS ano, rede FROM metas_uf
    ) ON COLUMNS(*))
    UNION ALL SELECT 'metas_municipios', * FROM (UNPIVOT (
        SELECT ano::VARCHAR AS ano, rede FROM metas_municipios
    ) ON COLUMNS(*))
)
SELECT table_name, column_name, code_value, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share_pct
FROM cells
GROUP BY table_name, column_name, code_value
