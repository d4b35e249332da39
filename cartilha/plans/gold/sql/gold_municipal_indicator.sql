-- One figure per year, municipality and network.
WITH networks (rede, rede_nome) AS (
    VALUES ('0', 'Total'), ('1', 'Federal'), ('2', 'Estadual'), ('3', 'Municipal'),
        ('4', 'Privada'), ('5', 'Pública'), ('6', 'Pública com Federal')
),
figures AS (
    SELECT ano, id_municipio, rede, count(*) AS source_rows,
        avg(taxa_alfabetizacao) AS taxa_alfabetizacao, avg(media_portugues) AS media_portugues,
        bool_or(list_count([*COLUMNS('^proporcao')]) > 0) AS tem_distribuicao_nivel
    FROM municipios
    WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL
    GROUP BY ALL
)
SELECT ano, id_municipio, rede AS rede_codigo, rede_nome, sigla_uf, regiao, source_rows,
    taxa_alfabetizacao, media_portugues, tem_distribuicao_nivel,
    EXISTS (FROM metas_municipios t WHERE t.id_municipio = f.id_municipio AND t.rede = rede_nome)
        AND f.rede <> '6' AS tem_registro_meta
FROM figures f LEFT JOIN networks USING (rede)
LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
