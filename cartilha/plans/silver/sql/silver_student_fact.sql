-- Every student row, decoded and marked.
WITH networks (rede, rede_nome) AS (
    VALUES ('0', 'Total'), ('1', 'Federal'), ('2', 'Estadual'), ('3', 'Municipal'),
        ('4', 'Privada'), ('5', 'Pública'), ('6', 'Pública com Federal')
)
SELECT ano, id_aluno, id_municipio, id_escola, left(id_municipio, 2) AS codigo_uf, sigla_uf, regiao,
    serie, caderno, rede AS rede_codigo, rede_nome,
    presenca = '1' AS presente, preenchimento_caderno = '1' AS prova_preenchida,
    presente AND prova_preenchida AS aluno_valido, alfabetizado = '1' AS alfabetizado,
    proficiencia, proficiencia - 743 AS distancia_corte,
    CASE WHEN proficiencia IS NULL THEN 'nao_avaliado' WHEN proficiencia < 693 THEN 'muito_abaixo'
        WHEN proficiencia < 743 THEN 'proximo_abaixo' WHEN proficiencia < 793 THEN 'proximo_acima'
        ELSE 'muito_acima' END AS faixa_proximidade,
    peso_aluno
FROM alunos LEFT JOIN networks USING (rede) LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
