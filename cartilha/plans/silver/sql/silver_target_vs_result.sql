-- Each municipal-network result against its target.
WITH targets AS (
    SELECT id_municipio, right(name, 4)::INTEGER AS ano_meta, meta,
        try_cast(regexp_extract(nivel_alfabetizacao, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS nivel
    FROM metas_municipios
        UNPIVOT INCLUDE NULLS (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (
        PARTITION BY id_municipio, name ORDER BY ano DESC, meta DESC, nivel DESC) = 1
),
integration AS (
    SELECT r.*, t.* EXCLUDE (id_municipio),
        CASE WHEN ano < 2024 THEN 'ano_base'
            WHEN meta IS NOT NULL THEN 'comparavel'
            WHEN r.id_municipio IN (SELECT id_municipio FROM targets) THEN 'meta_nao_publicada'
            ELSE 'municipio_sem_meta' END AS situacao_meta
    FROM municipios r LEFT JOIN targets t ON t.id_municipio = r.id_municipio AND ano_meta = ano
    WHERE rede = '3'
)
SELECT ano, id_municipio, left(id_municipio, 2) AS codigo_uf, sigla_uf, regiao,
    rede AS rede_codigo, 'Municipal' AS rede_nome, taxa_alfabetizacao, media_portugues,
    meta AS meta_alfabetizacao, nivel AS nivel_alfabetizacao,
    taxa_alfabetizacao - meta AS distancia_meta, taxa_alfabetizacao >= meta AS atingiu_meta,
    situacao_meta
FROM integration LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
