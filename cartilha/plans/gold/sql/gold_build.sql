-- Size and span of the four analytical tables.
WITH observed (nivel_territorial, entity_id, ano, rate) AS (
    SELECT 'municipio', id_municipio, ano, taxa_alfabetizacao FROM municipios WHERE rede = '3'
    UNION ALL SELECT 'uf', sigla_uf, ano, taxa_alfabetizacao FROM alfabetizacao WHERE rede = '5'
    UNION ALL SELECT 'brasil', 'BR', ano, taxa_alfabetizacao FROM metas_brasil
        WHERE rede = 'Pública'
),
indicator AS (
    SELECT DISTINCT ano, id_municipio, rede
    FROM municipios
    WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL
),
gaps AS (
    SELECT DISTINCT nivel_territorial, entity_id, ano
    FROM observed
    WHERE entity_id IS NOT NULL AND ano IS NOT NULL
)
SELECT 'indicador_municipio' AS table_name, count(*) AS row_count,
    count(DISTINCT id_municipio) AS municipalities, min(ano) AS first_year, max(ano) AS last_year
FROM indicator
UNION ALL
SELECT 'meta_vs_resultado', count(*),
    count(DISTINCT entity_id) FILTER (nivel_territorial = 'municipio'), min(ano), max(ano)
FROM gaps
UNION ALL
SELECT 'evolucao_temporal', count(DISTINCT id_municipio) * count(DISTINCT ano),
    count(DISTINCT id_municipio), min(ano), max(ano)
FROM indicator WHERE rede = '3'
UNION ALL
SELECT 'features_ml', count(*), count(DISTINCT id_municipio), min(ano), max(ano)
FROM indicator WHERE rede = '3'
