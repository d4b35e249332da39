-- Score variance by territorial tier.
WITH scored AS (
    SELECT ano, proficiencia AS score, peso_aluno AS weight, row_number() OVER () AS student,
        [regiao, sigla_uf, id_municipio, id_escola, student::VARCHAR] AS path
    FROM alunos JOIN estados ON codigo_uf = left(id_municipio, 2)
    WHERE presenca = '1' AND preenchimento_caderno = '1' AND peso_aluno > 0
        AND ano IS NOT NULL AND id_escola IS NOT NULL AND proficiencia IS NOT NULL
),
units AS (
    SELECT ano, path[:depth] AS unit, sum(weight) AS weight,
        if(min(score) = max(score), min(score), sum(weight * score) / sum(weight)) AS mean
    FROM (SELECT *, unnest(range(6)) AS depth FROM scored)
    GROUP BY ALL
)
SELECT u.ano, ['regiao', 'uf', 'municipio', 'escola', 'aluno'][len(u.unit)] AS tier,
    count(*) AS unit_count,
    sum(u.weight * (u.mean - p.mean) ** 2) / sum(u.weight) AS score_variance,
    100 * score_variance / nullif(sum(score_variance) OVER (PARTITION BY u.ano), 0) AS share_pct
FROM units u JOIN units p ON p.ano = u.ano AND p.unit = u.unit[:-2]
WHERE len(u.unit) > 0
GROUP BY u.ano, tier
