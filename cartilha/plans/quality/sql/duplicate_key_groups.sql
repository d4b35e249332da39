-- Repeated keys of results and students.
SELECT 'municipios' AS table_name, ano, id_municipio AS entity_id, rede, count(*) AS row_count,
    count(DISTINCT m) AS distinct_rows, count(DISTINCT m) > 1 AS conflicting
FROM municipios m GROUP BY ano, id_municipio, rede HAVING count(*) > 1
UNION ALL
SELECT 'alunos', ano, id_aluno, NULL, count(*), count(DISTINCT a), count(DISTINCT a) > 1
FROM alunos a GROUP BY ano, id_aluno HAVING count(*) > 1
