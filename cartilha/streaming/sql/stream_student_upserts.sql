-- The students after all corrections.
WITH deciding AS (
    SELECT * FROM eventos_aluno
    WHERE operacao IN ('upsert', 'delete')
        AND COLUMNS(['ano', 'id_aluno']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_aluno ORDER BY publicado_em DESC, id_evento DESC) = 1
)
SELECT *, NULL::BIGINT AS id_evento FROM alunos ANTI JOIN deciding USING (ano, id_aluno)
UNION ALL BY NAME
SELECT * EXCLUDE (publicado_em, recebido_em, operacao) FROM deciding WHERE operacao = 'upsert'
