-- Places covered by results, by targets and by neither.
WITH mentions (nivel_territorial, entity_id, is_result) AS (
    SELECT 'municipio', id_municipio, true FROM municipios
    UNION SELECT 'municipio', id_municipio, false FROM metas_municipios
    UNION SELECT 'uf', sigla_uf, true FROM alfabetizacao
    UNION SELECT 'uf', sigla_uf, false FROM metas_uf
),
sizes AS (
    SELECT nivel_territorial, expected, count(DISTINCT entity_id) AS in_either,
        count(entity_id) FILTER (is_result) AS with_result,
        count(entity_id) FILTER (NOT is_result) AS with_target
    FROM (VALUES ('municipio', 5570), ('uf', 27)) levels (nivel_territorial, expected)
    LEFT JOIN mentions USING (nivel_territorial)
    GROUP BY ALL
)
SELECT nivel_territorial, with_result, with_target, in_either - with_target AS result_only,
    in_either - with_result AS target_only, in_either, expected - in_either AS in_neither
FROM sizes
