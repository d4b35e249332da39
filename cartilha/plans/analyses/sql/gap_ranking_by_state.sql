-- Each state's five municipalities farthest below the 2024 target.
WITH rates AS (
    SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS rate
    FROM municipios
    WHERE rede = '3' AND id_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
),
targets AS (
    SELECT id_municipio, meta_alfabetizacao_2024 AS meta
    FROM metas_municipios
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, meta DESC) = 1
)
SELECT sigla_uf,
    (row_number() OVER (PARTITION BY sigla_uf ORDER BY rate - meta, id_municipio))::INTEGER
        AS state_rank,
    id_municipio, rate AS taxa_alfabetizacao, meta AS meta_alfabetizacao,
    rate - meta AS distancia_meta, count(*) OVER (PARTITION BY sigla_uf) AS below_in_state
FROM rates JOIN targets USING (id_municipio) JOIN estados ON codigo_uf = left(id_municipio, 2)
WHERE ano = 2024 AND rate < meta
QUALIFY state_rank <= 5
