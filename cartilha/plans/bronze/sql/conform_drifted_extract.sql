-- The later extraction in the declared columns and types.
WITH conformed AS (
    SELECT * REPLACE (
        CASE WHEN rede = trunc(rede) THEN rede::HUGEINT::VARCHAR END AS rede,
        CASE WHEN taxa_alfabetizacao SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
                AND isfinite(try_cast(taxa_alfabetizacao AS DOUBLE))
            THEN try_cast(taxa_alfabetizacao AS DOUBLE) END AS taxa_alfabetizacao)
    FROM municipios_reextracao
)
SELECT ano, id_municipio, serie, rede, taxa_alfabetizacao, media_portugues,
    COLUMNS('^proporcao'), NULL::DOUBLE AS proporcao_aluno_nivel_8
FROM conformed
