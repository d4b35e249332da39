-- Moves between score bands from 2023 to 2024.
WITH followed AS (
    SELECT max(proficiencia) FILTER (valid AND ano = 2023) AS was,
        max(proficiencia) FILTER (valid AND ano = 2024) AS now
    FROM (SELECT *, presenca = '1' AND preenchimento_caderno = '1' AS valid FROM alunos)
    WHERE id_aluno IS NOT NULL
    GROUP BY id_aluno
    HAVING bool_or(ano = 2023) AND bool_or(ano = 2024)
)
SELECT
    CASE WHEN was IS NULL THEN 'nao_avaliado' WHEN was < 693 THEN 'muito_abaixo'
        WHEN was < 743 THEN 'proximo_abaixo' WHEN was < 793 THEN 'proximo_acima'
        ELSE 'muito_acima' END AS band_2023,
    CASE WHEN now IS NULL THEN 'nao_avaliado' WHEN now < 693 THEN 'muito_abaixo'
        WHEN now < 743 THEN 'proximo_abaixo' WHEN now < 793 THEN 'proximo_acima'
        ELSE 'muito_acima' END AS band_2024,
    count(*) AS students, 100 * count(*) / sum(count(*)) OVER (PARTITION BY band_2023) AS share_pct,
    avg(now - was) AS mean_gain
FROM followed
GROUP BY band_2023, band_2024
