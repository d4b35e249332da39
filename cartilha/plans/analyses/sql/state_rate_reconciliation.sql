-- Published public-network rates of the states beside those of the student rows.
WITH published AS (
    SELECT ano, sigla_uf, avg(taxa_alfabetizacao) AS published_rate
    FROM alfabetizacao
    WHERE rede = '5' AND COLUMNS(['ano', 'sigla_uf', 'taxa_alfabetizacao']) IS NOT NULL
    GROUP BY ALL
),
recomputed AS (
    SELECT ano, sigla_uf,
        sum(peso_aluno * if(alfabetizado = '1', 100, 0)) / sum(peso_aluno) AS recomputed_rate
    FROM alunos JOIN estados ON codigo_uf = left(id_municipio, 2)
    WHERE rede IN ('2', '3') AND ano IS NOT NULL
        AND presenca = '1' AND preenchimento_caderno = '1' AND peso_aluno > 0
    GROUP BY ALL
)
SELECT ano, sigla_uf, published_rate, recomputed_rate,
    published_rate - recomputed_rate AS difference,
    CASE WHEN recomputed_rate IS NULL THEN 'published_only'
        WHEN published_rate IS NULL THEN 'students_only'
        WHEN abs(difference) <= 1 THEN 'agrees' ELSE 'differs' END AS status
FROM published FULL JOIN recomputed USING (ano, sigla_uf)
