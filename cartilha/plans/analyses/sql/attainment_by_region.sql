-- Attainment of the 2024 target by region.
WITH targets AS (
    SELECT id_municipio, meta_alfabetizacao_2024 AS meta
    FROM metas_municipios
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, meta DESC) = 1
)
SELECT regiao, count(*) AS municipios, count(*) FILTER (taxa_alfabetizacao >= meta) AS atingiram,
    round(100 * atingiram / count(*), 1) AS percentual,
    round(avg(taxa_alfabetizacao), 1) AS taxa_media,
    round(avg(taxa_alfabetizacao - meta), 1) AS distancia_media
FROM municipios JOIN targets USING (id_municipio)
LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
WHERE ano = 2024 AND rede = '3' AND targets.meta IS NOT NULL
GROUP BY regiao
ORDER BY percentual DESC
