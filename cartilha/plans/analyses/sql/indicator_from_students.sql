-- The public network's indicator at four territorial levels.
WITH students AS (
    SELECT *, presenca = '1' AND preenchimento_caderno = '1' AS valid,
        CASE WHEN valid AND peso_aluno > 0 THEN peso_aluno END AS weight,
        unnest(['municipio', 'uf', 'regiao', 'brasil']) AS nivel_territorial,
        unnest([id_municipio, sigla_uf, regiao, 'BR']) AS entity_id
    FROM alunos JOIN estados ON codigo_uf = left(id_municipio, 2)
    WHERE ano IS NOT NULL AND rede IN ('2', '3')
)
SELECT ano, nivel_territorial, entity_id, count(*) AS students,
    count(*) FILTER (valid) AS valid_students,
    sum(weight * if(alfabetizado = '1', 100, 0)) / sum(weight) AS taxa_alfabetizacao,
    sum(weight * proficiencia) / sum(weight) FILTER (proficiencia IS NOT NULL) AS media_portugues
FROM students
GROUP BY ALL
