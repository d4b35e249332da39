-- Needed and last yearly gain of each municipality.
WITH rates AS (
    SELECT id_municipio, rede,
        avg(taxa_alfabetizacao) FILTER (ano = 2023) AS taxa_2023,
        avg(taxa_alfabetizacao) FILTER (ano = 2024) AS taxa_2024
    FROM municipios
    WHERE rede = '3' AND id_municipio IS NOT NULL
    GROUP BY ALL
),
targets AS (
    SELECT id_municipio, meta_alfabetizacao_2030 AS meta
    FROM metas_municipios
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, meta DESC) = 1
)
SELECT id_municipio, taxa_2024, meta AS meta_2030,
    greatest((meta - taxa_2024) / 6, 0) AS required_gain, taxa_2024 - taxa_2023 AS last_gain,
    CASE WHEN taxa_2024 >= meta THEN 'reached' WHEN last_gain IS NULL THEN 'unknown'
        WHEN last_gain >= required_gain THEN 'on_pace' ELSE 'behind' END AS outlook
FROM rates JOIN targets USING (id_municipio)
WHERE taxa_2024 IS NOT NULL AND meta IS NOT NULL
