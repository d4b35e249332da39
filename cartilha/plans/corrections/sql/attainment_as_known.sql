-- Attainment of the 2024 target as known on the first of each month.
WITH targets AS (
    SELECT id_municipio, meta_alfabetizacao_2024 AS meta
    FROM metas_municipios
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, meta DESC) = 1
),
days AS (
    SELECT make_date(2025, unnest(range(3, 11))::INTEGER, 1) AS as_of
),
timeline AS (
    SELECT id_municipio, id_evento, publicado_em, recebido_em, operacao, taxa_alfabetizacao AS rate
    FROM eventos_indicador
    WHERE ano = 2024 AND serie = '2' AND rede = '3' AND operacao IN ('upsert', 'delete')
    UNION ALL
    SELECT id_municipio, NULL, NULL, TIMESTAMP '-infinity', 'upsert', avg(taxa_alfabetizacao)
    FROM municipios WHERE ano = 2024 AND serie = '2' AND rede = '3' GROUP BY id_municipio
),
standing AS (
    SELECT as_of, rate, meta
    FROM days JOIN timeline ON recebido_em < as_of JOIN targets USING (id_municipio)
    QUALIFY operacao = 'upsert' AND row_number() OVER (
        PARTITION BY as_of, id_municipio ORDER BY publicado_em DESC, id_evento DESC) = 1
)
SELECT as_of, count(meta) AS comparaveis, count(*) FILTER (rate >= meta) AS atingiram,
    100 * atingiram / greatest(comparaveis, 1) AS percentual
FROM days LEFT JOIN standing USING (as_of)
GROUP BY as_of
