-- Literacy flags that disagree with the score.
SELECT ano, sigla_uf, count(*) AS scored_rows,
    count(*) FILTER (proficiencia < 743 AND alfabetizado = '1') AS wrongly_literate,
    count(*) FILTER (proficiencia >= 743 AND alfabetizado = '0') AS wrongly_not_literate,
    count(*) FILTER (alfabetizado IS NULL OR alfabetizado NOT IN ('0', '1')) AS unreadable_flags,
    wrongly_literate = 0 AND wrongly_not_literate = 0 AS coherent
FROM alunos LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
WHERE proficiencia IS NOT NULL
GROUP BY ano, sigla_uf
