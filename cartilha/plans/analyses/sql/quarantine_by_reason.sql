-- The quarantine by reason.
WITH targets AS (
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
    FROM municipios r LEFT JOIN targets t ON t.id_municipio = r.id_municipio AND ano_meta = ano
    WHERE rede = '3'
)
SELECT
    if(situacao_meta = 'meta_nao_publicada', 'municipio consta na tabela, meta do ano e nula',
        'municipio ausente da tabela de metas') AS motivo_quarentena,
    count(*) AS linhas, count(DISTINCT id_municipio) AS municipios, count(DISTINCT sigla_uf) AS ufs
FROM integration LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
WHERE situacao_meta IN ('meta_nao_publicada', 'municipio_sem_meta')
GROUP BY ALL
ORDER BY linhas DESC
