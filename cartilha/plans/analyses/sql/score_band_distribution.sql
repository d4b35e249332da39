-- Valid students of 2024 by score band.
SELECT
    CASE WHEN proficiencia IS NULL THEN 'nao_avaliado' WHEN proficiencia < 693 THEN 'muito_abaixo'
        WHEN proficiencia < 743 THEN 'proximo_abaixo' WHEN proficiencia < 793 THEN 'proximo_acima'
        ELSE 'muito_acima' END AS faixa_proximidade,
    count(*) AS alunos, round(100 * count(*) / sum(count(*)) OVER (), 1) AS percentual,
    round(avg(proficiencia), 1) AS proficiencia_media
FROM alunos
WHERE ano = 2024 AND presenca = '1' AND preenchimento_caderno = '1'
GROUP BY faixa_proximidade
ORDER BY proficiencia_media
