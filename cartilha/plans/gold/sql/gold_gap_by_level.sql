-- Distance to the target at three territorial levels.
WITH observed (nivel_territorial, entity_id, ano, rate) AS (
    SELECT 'municipio', id_municipio, ano, taxa_alfabetizacao FROM municipios WHERE rede = '3'
    UNION ALL SELECT 'uf', sigla_uf, ano, taxa_alfabetizacao FROM alfabetizacao WHERE rede = '5'
    UNION ALL SELECT 'brasil', 'BR', ano, taxa_alfabetizacao FROM metas_brasil
        WHERE rede = 'Pública'
),
rates AS (
    SELECT nivel_territorial, entity_id, ano, avg(rate) AS rate
    FROM observed
    WHERE entity_id IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
),
wide AS (
    SELECT 'municipio' AS nivel_territorial, * FROM metas_municipios
    UNION ALL BY NAME SELECT 'uf' AS nivel_territorial, * FROM metas_uf
    UNION ALL BY NAME SELECT 'brasil' AS nivel_territorial, * FROM metas_brasil
),
targets AS (
    SELECT nivel_territorial, right(name, 4)::INTEGER AS ano_meta, meta,
        if(nivel_territorial = 'brasil', 'BR', coalesce(id_municipio, sigla_uf)) AS entity_id
    FROM wide UNPIVOT INCLUDE NULLS (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
    WHERE rede = if(nivel_territorial = 'municipio', 'Municipal', 'Pública')
    QUALIFY row_number() OVER (
        PARTITION BY nivel_territorial, entity_id, name ORDER BY ano DESC, meta DESC) = 1
)
SELECT nivel_territorial, entity_id, ano, rate AS taxa_alfabetizacao,
    max(meta) FILTER (ano_meta = ano) AS meta_alfabetizacao,
    rate - meta_alfabetizacao AS distancia_meta, rate >= meta_alfabetizacao AS atingiu_meta,
    CASE WHEN ano < 2024 THEN 'ano_base' WHEN meta_alfabetizacao IS NOT NULL THEN 'comparavel'
        WHEN count(ano_meta) > 0 THEN 'meta_nao_publicada' ELSE 'ente_sem_meta' END AS situacao_meta
FROM rates LEFT JOIN targets USING (nivel_territorial, entity_id)
GROUP BY nivel_territorial, entity_id, ano, rate
