-- The group just below the cut in each municipality.
SELECT ano, id_municipio, count(*) AS scored_students, count(*) FILTER (near) AS near_cut_students,
    100 * sum(if(proficiencia >= 743, peso_aluno, 0)) / sum(peso_aluno) AS literacy_rate,
    100 * sum(if(near, peso_aluno, 0)) / sum(peso_aluno) AS near_cut_pct,
    literacy_rate + near_cut_pct AS reachable_rate,
    sum(peso_aluno * (743 - proficiencia)) FILTER (near) / sum(peso_aluno) FILTER (near)
        AS mean_points_short
FROM (SELECT *, proficiencia >= 693 AND proficiencia < 743 AS near FROM alunos)
WHERE presenca = '1' AND preenchimento_caderno = '1' AND peso_aluno > 0
    AND ano IS NOT NULL AND id_municipio IS NOT NULL AND proficiencia IS NOT NULL
GROUP BY ano, id_municipio
