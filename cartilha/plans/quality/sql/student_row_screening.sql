-- Student rows by year and outcome of the screening.
WITH known AS (
    SELECT DISTINCT id_municipio FROM municipios WHERE id_municipio IS NOT NULL
),
outcomes AS (
    SELECT ano, CASE WHEN id_aluno IS NULL OR id_municipio IS NULL THEN 'missing_id'
        WHEN id_municipio NOT IN (FROM known) THEN 'unknown_municipality'
        WHEN proficiencia NOT BETWEEN 0 AND 1000 THEN 'score_out_of_range'
        WHEN alfabetizado = if(proficiencia >= 743, '0', '1') AND proficiencia IS NOT NULL
            THEN 'flag_mismatch'
        WHEN count(*) OVER (PARTITION BY ano, id_aluno) > 1 THEN 'repeated_key'
        ELSE 'approved' END AS outcome
    FROM alunos
)
SELECT ano, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
