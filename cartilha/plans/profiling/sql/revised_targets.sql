-- Targets that were published with different values.
WITH wide AS (
    SELECT 'municipio' AS nivel_territorial, * FROM metas_municipios
    UNION ALL BY NAME SELECT 'uf' AS nivel_territorial, * FROM metas_uf
    UNION ALL BY NAME SELECT 'brasil' AS nivel_territorial, * FROM metas_brasil
)
SELECT nivel_territorial, coalesce(id_municipio, sigla_uf) AS entity_id, rede,
    right(name, 4)::INTEGER AS ano_meta, count(DISTINCT meta) AS distinct_values,
    min(meta) AS lowest, max(meta) AS highest, min(ano) AS first_safra, max(ano) AS last_safra
FROM wide UNPIVOT (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
GROUP BY ALL
HAVING distinct_values > 1
