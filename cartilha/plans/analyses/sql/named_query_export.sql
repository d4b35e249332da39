-- Header and rows of each exported analysis.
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
),
located AS (
    SELECT * FROM integration LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
)
SELECT 'attainment_by_region' AS query_name,
    'regiao,municipios,atingiram,percentual,taxa_media,distancia_media' AS header,
    count(DISTINCT [regiao]) AS row_count
FROM located WHERE ano = 2024 AND meta IS NOT NULL
UNION ALL
SELECT 'farthest_from_target', 'id_municipio,sigla_uf,regiao,taxa_realizada,meta,distancia',
    least(count(*), 30)
FROM located WHERE ano = 2024 AND meta IS NOT NULL
UNION ALL
SELECT 'score_band_distribution', 'faixa_proximidade,alunos,percentual,proficiencia_media',
    count(DISTINCT [proficiencia < 693, proficiencia < 743, proficiencia < 793])
FROM alunos WHERE ano = 2024 AND presenca = '1' AND preenchimento_caderno = '1'
UNION ALL
SELECT 'quarantine_by_reason', 'motivo_quarentena,linhas,municipios,ufs',
    count(DISTINCT situacao_meta)
FROM located WHERE situacao_meta IN ('meta_nao_publicada', 'municipio_sem_meta')
UNION ALL
SELECT 'state_rate_change', 'sigla_uf,taxa_2023,taxa_2024,variacao', count(DISTINCT sigla_uf)
FROM located WHERE ano = 2024 AND sigla_uf IN (SELECT sigla_uf FROM located WHERE ano = 2023)
