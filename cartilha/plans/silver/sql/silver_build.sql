-- Rows going into a build of the refined layer and coming out of it.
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
wide AS (
    SELECT 'municipio' AS nivel_territorial, * FROM metas_municipios
    UNION ALL BY NAME SELECT 'uf' AS nivel_territorial, * FROM metas_uf
    UNION ALL BY NAME SELECT 'brasil' AS nivel_territorial, * FROM metas_brasil
),
entities AS (
    SELECT DISTINCT nivel_territorial, id_municipio, sigla_uf,
        if(rede IN ('Total', 'Federal', 'Estadual', 'Municipal', 'Privada', 'Pública'), rede, NULL)
    FROM wide
),
volumes (layer, table_name, row_count) AS (
    SELECT 'bronze', 'alfabetizacao', count(*) FROM alfabetizacao
    UNION ALL SELECT 'bronze', 'municipios', count(*) FROM municipios
    UNION ALL SELECT 'bronze', 'alunos', count(*) FROM alunos
    UNION ALL SELECT 'bronze', 'metas_brasil', count(*) FROM metas_brasil
    UNION ALL SELECT 'bronze', 'metas_uf', count(*) FROM metas_uf
    UNION ALL SELECT 'bronze', 'metas_municipios', count(*) FROM metas_municipios
    UNION ALL SELECT 'silver', 'fato_aluno', count(*) FROM alunos
    UNION ALL SELECT 'silver', 'fato_indicador_municipio', count(*) FROM municipios
    UNION ALL SELECT 'silver', 'fato_indicador_uf', count(*) FROM alfabetizacao
    UNION ALL SELECT 'silver', 'fato_meta', 7 * count(*) FROM entities
    UNION ALL SELECT 'silver', 'dim_rede', 7
    UNION ALL SELECT 'silver', 'dim_territorio', count(DISTINCT [id_municipio]) FROM municipios
    UNION ALL SELECT 'silver', 'meta_vs_resultado', count(*) FROM integration
    UNION ALL SELECT 'silver', 'quarentena', count(*) FROM integration
        WHERE situacao_meta IN ('meta_nao_publicada', 'municipio_sem_meta')
)
SELECT * FROM volumes
