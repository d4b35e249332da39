-- School results, suppressed for small groups.
WITH students AS (
    SELECT *, presenca = '1' AND preenchimento_caderno = '1' AS valid,
        CASE WHEN valid AND peso_aluno > 0 THEN peso_aluno END AS weight
    FROM alunos
    WHERE COLUMNS(['ano', 'id_municipio', 'id_escola', 'serie']) IS NOT NULL
)
SELECT ano, id_municipio, id_escola, serie, count(DISTINCT id_aluno) FILTER (valid) AS tested,
    tested < 10 AS suppressed,
    CASE WHEN tested >= 10
        THEN sum(weight * if(alfabetizado = '1', 100, 0)) / sum(weight) END AS literacy_rate,
    CASE WHEN tested >= 10
        THEN sum(weight * proficiencia) / sum(weight) FILTER (proficiencia IS NOT NULL)
        END AS mean_score
FROM students
GROUP BY ano, id_municipio, id_escola, serie
