-- Prevailing targets that are out of range, fall, or are missing between two others.
WITH networks (rede_codigo, rede) AS (
    VALUES ('0', 'Total'), ('1', 'Federal'), ('2', 'Estadual'), ('3', 'Municipal'),
        ('4', 'Privada'), ('5', 'Pública')
),
wide AS (
    SELECT 'municipio' AS nivel_territorial, * FROM metas_municipios
    UNION ALL BY NAME SELECT 'uf' AS nivel_territorial, * FROM metas_uf
    UNION ALL BY NAME SELECT 'brasil' AS nivel_territorial, * FROM metas_brasil
),
targets AS (
    SELECT nivel_territorial, id_municipio, sigla_uf, rede_codigo,
        right(name, 4)::INTEGER AS ano_meta, meta
    FROM (FROM wide LEFT JOIN networks USING (rede))
        UNPIVOT INCLUDE NULLS (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nivel_territorial, id_municipio, sigla_uf, rede_codigo, name
        ORDER BY ano DESC, meta DESC)
),
paths AS (
    SELECT *, lag(meta IGNORE NULLS) OVER years AS previous_target,
        lead(meta IGNORE NULLS) OVER years AS next_target
    FROM targets
    WINDOW years AS (
        PARTITION BY nivel_territorial, id_municipio, sigla_uf, rede_codigo ORDER BY ano_meta)
)
SELECT nivel_territorial, id_municipio, sigla_uf, rede_codigo, ano_meta,
    meta AS meta_alfabetizacao, previous_target,
    CASE WHEN meta < 0 OR meta > 100 THEN 'out_of_range'
        WHEN meta < previous_target AND previous_target <= 100 THEN 'falls'
        WHEN meta IS NULL AND previous_target + next_target IS NOT NULL THEN 'gap' END AS fault
FROM paths
WHERE fault IS NOT NULL
