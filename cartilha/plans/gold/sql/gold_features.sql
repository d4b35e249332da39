-- Model features per municipality and year.
WITH targets AS (
    SELECT id_municipio, right(name, 4)::INTEGER AS ano_meta, meta
    FROM metas_municipios
        UNPIVOT INCLUDE NULLS (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio, name ORDER BY ano DESC, meta DESC) = 1
),
published AS (
    SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS rate, avg(media_portugues) AS score
    FROM municipios
    WHERE rede = '3' AND id_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
),
enrolled AS (
    SELECT id_municipio, ano, count(*) AS n, count(DISTINCT id_escola) AS schools,
        count(*) FILTER (presenca = '1' AND preenchimento_caderno = '1') AS valid,
        count(*) FILTER (presenca = '1' AND preenchimento_caderno = '1'
            AND proficiencia >= 693 AND proficiencia < 743) AS near
    FROM alunos
    WHERE rede = '3'
    GROUP BY ALL
)
SELECT r.id_municipio, r.ano, regiao, r.rate AS taxa_alfabetizacao, r.score AS media_portugues,
    p.rate AS previous_rate, coalesce(n, 0) AS students, coalesce(schools, 0) AS schools,
    100 * valid / n AS participation_pct, 100 * near / nullif(valid, 0) AS near_cut_pct,
    meta AS next_target
FROM published r
LEFT JOIN enrolled USING (id_municipio, ano)
LEFT JOIN published p ON p.id_municipio = r.id_municipio AND p.ano = r.ano - 1
LEFT JOIN targets t ON t.id_municipio = r.id_municipio AND ano_meta = r.ano + 1
LEFT JOIN estados ON codigo_uf = left(r.id_municipio, 2)
