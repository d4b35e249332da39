-- Municipal rates after all student corrections.
WITH deciding AS (
    SELECT * FROM eventos_aluno
    WHERE operacao IN ('upsert', 'delete')
        AND COLUMNS(['ano', 'id_aluno']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_aluno ORDER BY publicado_em DESC, id_evento DESC) = 1
),
corrected AS (
    SELECT *, NULL::BIGINT AS id_evento FROM alunos ANTI JOIN deciding USING (ano, id_aluno)
    UNION ALL BY NAME
    SELECT * EXCLUDE (publicado_em, recebido_em, operacao) FROM deciding WHERE operacao = 'upsert'
),
marked AS (
    SELECT *, presenca = '1' AND preenchimento_caderno = '1' AS valid,
        CASE WHEN valid AND peso_aluno > 0 THEN peso_aluno END AS weight
    FROM corrected
)
SELECT ano, id_municipio, count(*) AS students, count(*) FILTER (valid) AS valid_students,
    sum(weight * if(alfabetizado = '1', 100, 0)) / sum(weight) AS taxa_alfabetizacao
FROM marked
GROUP BY ALL
