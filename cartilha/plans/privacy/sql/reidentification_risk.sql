-- Small groups of students by year and municipality.
WITH classes AS (
    SELECT ano, id_municipio, count(DISTINCT id_aluno) AS size
    FROM alunos
    GROUP BY ano, id_municipio, id_escola, serie
    HAVING size > 0
)
SELECT ano, id_municipio, count(*) AS group_count, count(*) FILTER (size < 10) AS small_groups,
    sum(size)::BIGINT AS students, sum(if(size < 10, size, 0))::BIGINT AS exposed_students,
    min(size) AS smallest_group, 100 * exposed_students / students AS exposed_pct
FROM classes
GROUP BY ano, id_municipio
