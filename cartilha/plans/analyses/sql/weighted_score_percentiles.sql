-- Exact weighted score percentiles by year and state.
WITH scored AS (
    SELECT ano, unnest([sigla_uf, 'BR']) AS sigla_uf, proficiencia, peso_aluno
    FROM alunos LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
    WHERE presenca = '1' AND preenchimento_caderno = '1' AND peso_aluno > 0
        AND ano IS NOT NULL AND proficiencia IS NOT NULL
),
shares AS (
    SELECT *, fsum(peso_aluno) OVER (PARTITION BY ano, sigla_uf ORDER BY proficiencia)
        / fsum(peso_aluno) OVER (PARTITION BY ano, sigla_uf) + 1e-12 AS share
    FROM scored
)
SELECT ano, sigla_uf, count(*) AS students,
    min(proficiencia) FILTER (share >= 0.1) AS p10,
    min(proficiencia) FILTER (share >= 0.25) AS p25,
    min(proficiencia) FILTER (share >= 0.5) AS p50,
    min(proficiencia) FILTER (share >= 0.75) AS p75,
    min(proficiencia) FILTER (share >= 0.9) AS p90
FROM shares
GROUP BY ALL
