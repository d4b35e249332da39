-- How each step of the chain ends.
WITH blocking (rule_id, found) AS (
    SELECT 'Q1', count(*) FROM municipios WHERE rede = '3' AND id_municipio IS NULL
    UNION ALL SELECT 'Q2', count(*) FROM municipios WHERE length(id_municipio) <> 7
    UNION ALL SELECT 'Q3', count(*)
        FROM (SELECT 1 FROM municipios GROUP BY ano, id_municipio, rede HAVING count(*) > 1)
    UNION ALL SELECT 'Q4', count(DISTINCT [id_municipio])
        FROM municipios ANTI JOIN estados ON codigo_uf = left(id_municipio, 2)
    UNION ALL SELECT 'Q5', count(*) FROM alunos
        WHERE alfabetizado = if(proficiencia >= 743, '0', '1') AND proficiencia IS NOT NULL
),
gate AS (
    SELECT string_agg(rule_id, ',' ORDER BY rule_id) AS failed FROM blocking WHERE found > 0
)
SELECT 1 AS step_number, 'catalog' AS step_name, 'SUCCEEDED' AS status, 7 AS tables_published,
    NULL AS failed_rules
UNION ALL SELECT 2, 'silver', 'SUCCEEDED', 8, NULL
UNION ALL SELECT 3, 'quality', if(failed IS NULL, 'SUCCEEDED', 'FAILED'), 0, failed FROM gate
UNION ALL SELECT 4, 'gold', if(failed IS NULL, 'SUCCEEDED', 'SKIPPED'), if(failed IS NULL, 4, 0),
    NULL FROM gate
