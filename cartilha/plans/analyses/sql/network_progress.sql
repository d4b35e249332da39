-- Change from 2023 to 2024 by state and network.
WITH rates AS (
    SELECT id_municipio, rede,
        avg(taxa_alfabetizacao) FILTER (ano = 2023) AS taxa_2023,
        avg(taxa_alfabetizacao) FILTER (ano = 2024) AS taxa_2024
    FROM municipios
    WHERE rede IS NOT NULL AND id_municipio IS NOT NULL
    GROUP BY ALL
)
SELECT sigla_uf, rede AS rede_codigo, count(*) AS municipalities,
    count(*) FILTER (taxa_2024 > taxa_2023) AS improved,
    count(*) FILTER (taxa_2024 < taxa_2023) AS worsened,
    avg(taxa_2024 - taxa_2023) AS mean_change, median(taxa_2024 - taxa_2023) AS median_change
FROM rates LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
WHERE taxa_2024 - taxa_2023 IS NOT NULL
GROUP BY ALL
