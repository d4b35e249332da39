-- How each step ends before and after the repair.
WITH sound_results AS (
    SELECT 1 FROM municipios JOIN estados ON codigo_uf = left(id_municipio, 2)
    WHERE length(id_municipio) = 7
    GROUP BY ano, id_municipio, rede
    HAVING count(*) = 1
),
attempts (attempt, results, students) AS (
    SELECT 1, (SELECT count(*) FROM municipios), count(*) FROM alunos
    UNION ALL
    SELECT 2, (SELECT count(*) FROM sound_results), count(*) FROM alunos
    WHERE (alfabetizado = if(proficiencia >= 743, '0', '1') AND proficiencia IS NOT NULL)
        IS NOT TRUE
),
gated AS (
    SELECT *, results + students = min(results + students) OVER () AS passes FROM attempts
)
SELECT attempt, step_name,
    CASE WHEN passes OR step_name IN ('catalog', 'silver') THEN 'SUCCEEDED'
        WHEN step_name = 'quality' THEN 'FAILED' ELSE 'SKIPPED' END AS status,
    CASE WHEN step_name = 'silver' THEN results END AS indicator_rows,
    CASE WHEN step_name = 'silver' THEN students END AS student_rows
FROM (SELECT *, unnest(['catalog', 'silver', 'quality', 'gold']) AS step_name FROM gated)
