-- Every municipality in every year.
WITH rates AS (
    SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS rate
    FROM municipios
    WHERE rede = '3' AND id_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT id_municipio, unnest((SELECT list(DISTINCT ano) FROM rates)) AS ano
    FROM (SELECT DISTINCT id_municipio FROM rates)
)
SELECT g.id_municipio, g.ano, sigla_uf, r.ano IS NOT NULL AS observed,
    r.rate AS taxa_alfabetizacao, p.rate AS previous_rate, r.rate - p.rate AS rate_change,
    bool_and(r.rate IS NOT NULL) OVER (PARTITION BY g.id_municipio) AS complete_series
FROM grid g
LEFT JOIN rates r ON r.id_municipio = g.id_municipio AND r.ano = g.ano
LEFT JOIN rates p ON p.id_municipio = g.id_municipio AND p.ano = g.ano - 1
LEFT JOIN estados ON codigo_uf = left(g.id_municipio, 2)
