-- Spread of the municipal rates by state and year.
WITH rates AS (
    SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS rate
    FROM municipios
    WHERE rede = '3' AND id_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
),
spread AS (
    SELECT ano, coalesce(sigla_uf, 'BR') AS sigla_uf, count(*) AS municipalities,
        avg(rate) AS mean_rate, min(rate) AS min_rate, max(rate) AS max_rate,
        max(rate) - min(rate) AS rate_range, stddev_samp(rate) AS stddev_rate
    FROM rates JOIN estados ON codigo_uf = left(id_municipio, 2)
    WHERE rate IS NOT NULL
    GROUP BY ano, ROLLUP (estados.sigla_uf)
)
SELECT s.*, s.stddev_rate - p.stddev_rate AS stddev_change
FROM spread s LEFT JOIN spread p ON p.sigla_uf = s.sigla_uf AND p.ano = s.ano - 1
