-- Every state result, decoded and with its region.
WITH networks (rede, rede_nome) AS (
    VALUES ('0', 'Total'), ('1', 'Federal'), ('2', 'Estadual'), ('3', 'Municipal'),
        ('4', 'Privada'), ('5', 'Pública'), ('6', 'Pública com Federal')
)
SELECT ano, sigla_uf, regiao, serie, rede AS rede_codigo, rede_nome,
    taxa_alfabetizacao, media_portugues,
    list_count([*COLUMNS('^proporcao')]) > 0 AS tem_distribuicao_nivel, COLUMNS('^proporcao')
FROM alfabetizacao LEFT JOIN networks USING (rede) LEFT JOIN estados USING (sigla_uf)
