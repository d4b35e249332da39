-- The 30 results farthest below the 2024 target.
WITH targets AS (
    SELECT id_municipio, meta_alfabetizacao_2024 AS meta
    FROM metas_municipios
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, meta DESC) = 1
)
SELECT id_municipio, sigla_uf, regiao, round(taxa_alfabetizacao, 1) AS taxa_realizada,
    round(targets.meta, 1) AS meta, round(taxa_alfabetizacao - targets.meta, 1) AS distancia
FROM municipios JOIN targets USING (id_municipio)
LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
WHERE ano = 2024 AND rede = '3' AND targets.meta IS NOT NULL
ORDER BY taxa_alfabetizacao - targets.meta, id_municipio
LIMIT 30
