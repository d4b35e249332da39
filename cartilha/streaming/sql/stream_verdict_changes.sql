-- Verdicts on the 2024 target that corrections turned.
WITH deciding AS (
    SELECT * FROM eventos_indicador
    WHERE operacao IN ('upsert', 'delete')
        AND COLUMNS(['ano', 'id_municipio', 'serie', 'rede']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_municipio, serie, rede ORDER BY publicado_em DESC, id_evento DESC) = 1
),
targets AS (
    SELECT id_municipio, meta_alfabetizacao_2024 AS meta
    FROM metas_municipios
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, meta DESC) = 1
),
batch AS (
    SELECT id_municipio, avg(taxa_alfabetizacao) AS rate_before
    FROM municipios WHERE ano = 2024 AND serie = '2' AND rede = '3' GROUP BY ALL
)
SELECT id_municipio, id_evento, meta AS meta_2024, rate_before,
    CASE WHEN operacao = 'upsert' THEN taxa_alfabetizacao END AS rate_after,
    rate_before >= meta AS met_before, rate_after >= meta AS met_after
FROM deciding JOIN targets USING (id_municipio) LEFT JOIN batch USING (id_municipio)
WHERE ano = 2024 AND serie = '2' AND rede = '3' AND met_before IS DISTINCT FROM met_after
