-- The share of municipal-network results in quarantine, by year and state.
WITH targets AS (
    SELECT id_municipio, right(name, 4)::INTEGER AS ano_meta, meta
    FROM metas_municipios
        UNPIVOT INCLUDE NULLS (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio, name ORDER BY ano DESC, meta DESC) = 1
),
integration AS (
    SELECT ano, unnest([sigla_uf, 'BR']) AS sigla_uf,
        meta IS NULL AND (ano IS NULL OR ano >= 2024) AS set_aside
    FROM municipios r
    LEFT JOIN targets t ON t.id_municipio = r.id_municipio AND ano_meta = ano
    LEFT JOIN estados ON codigo_uf = left(r.id_municipio, 2)
    WHERE rede = '3'
)
SELECT ano, sigla_uf, count(*) AS results, count(*) FILTER (set_aside) AS quarantined,
    100 * quarantined / results AS quarantined_pct,
    10 * quarantined - results > 9 * sqrt(results) AS implausible
FROM integration
GROUP BY ano, sigla_uf
