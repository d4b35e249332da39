-- The prevailing target of each entity, network and year.
WITH networks (rede, rede_nome) AS (
    VALUES ('0', 'Total'), ('1', 'Federal'), ('2', 'Estadual'), ('3', 'Municipal'),
        ('4', 'Privada'), ('5', 'Pública'), ('6', 'Pública com Federal')
),
wide AS (
    SELECT 'municipio' AS nivel_territorial, * FROM metas_municipios
    UNION ALL BY NAME SELECT 'uf' AS nivel_territorial, * FROM metas_uf
    UNION ALL BY NAME SELECT 'brasil' AS nivel_territorial, * FROM metas_brasil
),
cells AS (
    SELECT * EXCLUDE (rede, nivel_alfabetizacao), rede AS network_text,
        try_cast(regexp_extract(nivel_alfabetizacao, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS nivel
    FROM wide UNPIVOT INCLUDE NULLS (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
)
SELECT nivel_territorial, ano AS safra, right(name, 4)::INTEGER AS ano_meta, id_municipio, sigla_uf,
    rede AS rede_codigo, rede_nome, meta AS meta_alfabetizacao, taxa_alfabetizacao,
    percentual_participacao, nivel AS nivel_alfabetizacao
FROM cells LEFT JOIN networks ON rede_nome = network_text AND rede <> '6'
QUALIFY row_number() OVER (
    PARTITION BY nivel_territorial, id_municipio, sigla_uf, rede, name
    ORDER BY ano DESC, meta DESC, nivel DESC, taxa_alfabetizacao DESC, percentual_participacao DESC
) = 1
