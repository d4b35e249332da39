-- Students to lift over the cut to meet the 2024 target.
WITH targets AS (
    SELECT id_municipio, meta_alfabetizacao_2024 AS meta
    FROM metas_municipios
    WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, meta DESC) = 1
),
students AS (
    SELECT id_municipio, proficiencia, peso_aluno, sum(peso_aluno) OVER place AS weight,
        sum(if(proficiencia >= 743, peso_aluno, 0)) OVER place AS literate
    FROM alunos
    WHERE ano = 2024 AND rede = '3' AND presenca = '1' AND preenchimento_caderno = '1'
        AND proficiencia IS NOT NULL AND peso_aluno > 0
    WINDOW place AS (PARTITION BY id_municipio)
),
queue AS (
    SELECT *, count(*) OVER turn AS lifted, sum(peso_aluno) OVER turn AS lifted_weight
    FROM students
    WHERE proficiencia < 743
    WINDOW turn AS (PARTITION BY id_municipio ORDER BY proficiencia DESC, peso_aluno DESC
        ROWS UNBOUNDED PRECEDING)
)
SELECT id_municipio, max(100 * literate / weight) AS literacy_rate, meta AS meta_2024,
    min(lifted) AS students_needed, max(proficiencia) AS lowest_score,
    max(proficiencia) >= 693 AS within_near_band
FROM queue JOIN targets USING (id_municipio)
WHERE meta <= 100 AND 100 * literate / weight < meta - 1e-9
    AND 100 * (literate + lifted_weight) / weight >= meta - 1e-9
GROUP BY id_municipio, meta
