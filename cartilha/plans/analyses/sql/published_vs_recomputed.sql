-- Published rates beside those of the student rows.
WITH rates AS (
    SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS rate
    FROM municipios
    WHERE rede = '3' AND id_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
),
recomputed AS (
    SELECT ano, id_municipio,
        sum(peso_aluno * if(alfabetizado = '1', 100, 0)) / sum(peso_aluno) AS recomputed_rate
    FROM alunos
    WHERE rede = '3' AND ano IS NOT NULL AND id_municipio IS NOT NULL
        AND presenca = '1' AND preenchimento_caderno = '1' AND peso_aluno > 0
    GROUP BY ALL
)
SELECT ano, id_municipio, rate AS published_rate, recomputed_rate,
    rate - recomputed_rate AS difference,
    CASE WHEN recomputed_rate IS NULL THEN 'published_only' WHEN rate IS NULL THEN 'students_only'
        WHEN abs(difference) <= 1 THEN 'agrees' ELSE 'differs' END AS status
FROM rates FULL JOIN recomputed USING (ano, id_municipio)
WHERE coalesce(rate, recomputed_rate) IS NOT NULL
