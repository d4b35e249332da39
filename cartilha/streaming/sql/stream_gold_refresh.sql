-- Model features and the verdict on the target, after all three correction feeds.
WITH result_events AS (
    SELECT * FROM eventos_indicador
    WHERE operacao IN ('upsert', 'delete')
        AND COLUMNS(['ano', 'id_municipio', 'serie', 'rede']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_municipio, serie, rede ORDER BY publicado_em DESC, id_evento DESC) = 1
),
published AS (
    SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS rate, avg(media_portugues) AS score
    FROM (FROM municipios ANTI JOIN result_events USING (ano, id_municipio, serie, rede)
        UNION ALL BY NAME FROM result_events WHERE operacao = 'upsert')
    WHERE rede = '3' AND id_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
),
student_events AS (
    SELECT * FROM eventos_aluno
    WHERE operacao IN ('upsert', 'delete') AND COLUMNS(['ano', 'id_aluno']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_aluno ORDER BY publicado_em DESC, id_evento DESC) = 1
),
enrolled AS (
    SELECT id_municipio, ano, count(*) AS n, count(DISTINCT id_escola) AS schools,
        count(*) FILTER (presenca = '1' AND preenchimento_caderno = '1') AS valid,
        count(*) FILTER (presenca = '1' AND preenchimento_caderno = '1'
            AND proficiencia >= 693 AND proficiencia < 743) AS near
    FROM (FROM alunos ANTI JOIN student_events USING (ano, id_aluno)
        UNION ALL BY NAME FROM student_events WHERE operacao = 'upsert')
    WHERE rede = '3'
    GROUP BY ALL
),
messages AS (
    SELECT body ->> 'id_municipio' AS id_municipio,
        try_cast(body ->> 'ano_meta' AS INTEGER) AS ano_meta,
        try_cast(body ->> 'safra' AS INTEGER) AS safra,
        try_cast(body ->> 'meta' AS DOUBLE) AS meta, id_mensagem, recebido_em
    FROM (SELECT *, CASE WHEN json_valid(corpo) THEN corpo END AS body FROM mensagens_metas)
    WHERE json_type(body, 'id_municipio') = 'VARCHAR' AND (body ->> 'rede') = 'Municipal'
        AND json_type(body, 'safra') IN ('BIGINT', 'UBIGINT') AND safra IS NOT NULL
        AND json_type(body, 'ano_meta') IN ('BIGINT', 'UBIGINT') AND ano_meta IS NOT NULL
        AND (coalesce(json_type(body, 'meta'), 'NULL') = 'NULL'
            OR json_type(body, 'meta') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(meta))
),
targets AS (
    SELECT id_municipio, ano_meta, meta
    FROM (FROM messages
        UNION ALL
        SELECT id_municipio, right(name, 4)::INTEGER, ano, meta, NULL, NULL
        FROM metas_municipios
            UNPIVOT INCLUDE NULLS (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
        WHERE rede = 'Municipal' AND id_municipio IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY id_municipio, ano_meta
        ORDER BY safra DESC, recebido_em DESC, id_mensagem DESC, meta DESC) = 1
)
SELECT r.id_municipio, r.ano, regiao, r.rate AS taxa_alfabetizacao, r.score AS media_portugues,
    p.rate AS previous_rate, coalesce(n, 0) AS students, coalesce(schools, 0) AS schools,
    100 * valid / n AS participation_pct, 100 * near / nullif(valid, 0) AS near_cut_pct,
    coming.meta AS next_target, due.meta AS meta_alfabetizacao, r.rate >= due.meta AS atingiu_meta,
    CASE WHEN r.ano < 2024 THEN 'ano_base' WHEN due.meta IS NOT NULL THEN 'comparavel'
        WHEN r.id_municipio IN (SELECT id_municipio FROM targets) THEN 'meta_nao_publicada'
        ELSE 'ente_sem_meta' END AS situacao_meta
FROM published r
LEFT JOIN enrolled USING (id_municipio, ano)
LEFT JOIN published p ON p.id_municipio = r.id_municipio AND p.ano = r.ano - 1
LEFT JOIN targets due ON due.id_municipio = r.id_municipio AND due.ano_meta = r.ano
LEFT JOIN targets coming ON coming.id_municipio = r.id_municipio AND coming.ano_meta = r.ano + 1
LEFT JOIN estados ON codigo_uf = left(r.id_municipio, 2)
