-- The integration, rebuilt in full on the corrected results.
WITH deciding AS (
    SELECT * FROM eventos_indicador
    WHERE operacao IN ('upsert', 'delete')
        AND COLUMNS(['ano', 'id_municipio', 'serie', 'rede']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_municipio, serie, rede ORDER BY publicado_em DESC, id_evento DESC) = 1
),
corrected AS (
    SELECT ano, id_municipio, serie, rede, taxa_alfabetizacao, media_portugues, id_evento
    FROM deciding WHERE operacao = 'upsert'
    UNION ALL
    SELECT ano, id_municipio, serie, rede, taxa_alfabetizacao, media_portugues, NULL
    FROM municipios ANTI JOIN deciding USING (ano, id_municipio, serie, rede)
),
targets AS (
    SELECT id_municipio, right(name, 4)::INTEGER AS ano_meta, meta
    FROM metas_municipios
        UNPIVOT INCLUDE NULLS (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio, name ORDER BY ano DESC, meta DESC) = 1
),
integration AS (
    SELECT r.*, t.* EXCLUDE (id_municipio),
        CASE WHEN ano < 2024 THEN 'ano_base'
            WHEN meta IS NOT NULL THEN 'comparavel'
            WHEN r.id_municipio IN (SELECT id_municipio FROM targets) THEN 'meta_nao_publicada'
            ELSE 'municipio_sem_meta' END AS situacao_meta
    FROM corrected r LEFT JOIN targets t ON t.id_municipio = r.id_municipio AND ano_meta = ano
    WHERE rede = '3'
)
SELECT ano, id_municipio, serie, taxa_alfabetizacao, meta AS meta_alfabetizacao,
    taxa_alfabetizacao >= meta AS atingiu_meta, situacao_meta
FROM integration
