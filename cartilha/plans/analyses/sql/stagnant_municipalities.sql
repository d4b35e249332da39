-- Municipalities whose rate did not rise in 2024.
WITH rates AS (
    SELECT id_municipio, rede,
        avg(taxa_alfabetizacao) FILTER (ano = 2023) AS taxa_2023,
        avg(taxa_alfabetizacao) FILTER (ano = 2024) AS taxa_2024
    FROM municipios
    WHERE rede = '3' AND id_municipio IS NOT NULL
    GROUP BY ALL
),
targets AS (
    SELECT id_municipio, meta_alfabetizacao_2024 AS meta
    FROM metas_municipios
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, meta DESC) = 1
)
SELECT id_municipio, sigla_uf, taxa_2023, taxa_2024, taxa_2024 - taxa_2023 AS variacao,
    meta AS meta_2024, taxa_2024 < meta AS below_target
FROM rates LEFT JOIN targets USING (id_municipio)
LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
WHERE taxa_2024 <= taxa_2023
