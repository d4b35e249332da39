-- Municipalities whose 2024 verdict differs between the first and the current target.
WITH rates AS (
    SELECT id_municipio, avg(taxa_alfabetizacao) AS taxa_2024
    FROM municipios
    WHERE rede = '3' AND ano = 2024
    GROUP BY ALL
),
first_targets AS (
    SELECT id_municipio, meta_alfabetizacao_2024 AS first_target
    FROM metas_municipios
    WHERE rede = 'Municipal' AND first_target IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano, first_target DESC) = 1
),
current_targets AS (
    SELECT id_municipio, meta_alfabetizacao_2024 AS current_target
    FROM metas_municipios
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, current_target DESC) = 1
)
SELECT *, taxa_2024 >= first_target AS met_first, taxa_2024 >= current_target AS met_current
FROM rates JOIN first_targets USING (id_municipio) JOIN current_targets USING (id_municipio)
WHERE met_first IS DISTINCT FROM met_current
