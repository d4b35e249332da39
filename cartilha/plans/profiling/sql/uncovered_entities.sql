-- Places that lack either results or targets.
WITH mentions (nivel_territorial, entity_id, is_result) AS (
    SELECT 'municipio', id_municipio, true FROM municipios
    UNION SELECT 'municipio', id_municipio, false FROM metas_municipios
    UNION SELECT 'uf', sigla_uf, true FROM alfabetizacao
    UNION SELECT 'uf', sigla_uf, false FROM metas_uf
)
SELECT nivel_territorial, entity_id, if(bool_or(is_result), 'target', 'result') AS lacking
FROM mentions
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING count(*) = 1
