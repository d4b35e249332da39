-- Each state's distribution over the nine levels.
WITH shares AS (
    SELECT id_municipio, right(name, 1)::INTEGER AS nivel, avg(share) AS share
    FROM (FROM municipios WHERE ano = 2024 AND rede = '3' AND COLUMNS('^proporcao') IS NOT NULL)
        UNPIVOT (share FOR name IN (COLUMNS('^proporcao')))
    GROUP BY ALL
),
weights AS (
    SELECT id_municipio, count(*) AS weight
    FROM alunos
    WHERE ano = 2024 AND rede = '3' AND presenca = '1' AND preenchimento_caderno = '1'
    GROUP BY ALL
)
SELECT sigla_uf, nivel, count(*) AS municipalities, sum(share * weight) / sum(weight) AS share_pct,
    sum(share_pct) OVER (PARTITION BY sigla_uf ORDER BY nivel) AS cumulative_pct
FROM shares JOIN weights USING (id_municipio) JOIN estados ON codigo_uf = left(id_municipio, 2)
GROUP BY sigla_uf, nivel
