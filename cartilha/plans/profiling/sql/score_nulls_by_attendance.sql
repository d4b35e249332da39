-- Missing scores by attendance flags.
SELECT presenca, preenchimento_caderno, count(*) AS row_count,
    count(*) FILTER (proficiencia IS NULL) AS null_scores,
    if(presenca = '1' AND preenchimento_caderno = '1', null_scores, row_count - null_scores)
        AS unexplained
FROM alunos
GROUP BY presenca, preenchimento_caderno
