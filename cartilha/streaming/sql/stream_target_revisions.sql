-- The municipal targets after all revision messages.
WITH bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(corpo) THEN corpo END AS body FROM mensagens_metas
),
messages AS (
    SELECT *,
        CASE WHEN coalesce(trim(corpo, ' '), '') = '' THEN 'empty'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
            WHEN json_type(body, 'id_municipio') = 'VARCHAR' AND json_type(body, 'rede') = 'VARCHAR'
                AND json_type(body, 'safra') IN ('BIGINT', 'UBIGINT')
                AND json_type(body, 'ano_meta') IN ('BIGINT', 'UBIGINT')
                AND try_cast(body ->> 'safra' AS INTEGER) IS NOT NULL
                AND try_cast(body ->> 'ano_meta' AS INTEGER) IS NOT NULL
                AND (coalesce(json_type(body, 'meta'), 'NULL') = 'NULL'
                    OR json_type(body, 'meta') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        AND isfinite(try_cast(body ->> 'meta' AS DOUBLE))) THEN 'accepted'
            ELSE 'bad_field' END AS status,
        CASE WHEN status = 'accepted' THEN body END AS fields
    FROM bodies
),
candidates (id_municipio, ano_meta, safra, meta_alfabetizacao, id_mensagem, recebido_em) AS (
    SELECT fields ->> 'id_municipio', (fields ->> 'ano_meta')::INTEGER,
        (fields ->> 'safra')::INTEGER, (fields ->> 'meta')::DOUBLE, id_mensagem, recebido_em
    FROM messages WHERE (fields ->> 'rede') = 'Municipal'
    UNION ALL
    SELECT id_municipio, right(name, 4)::INTEGER, ano, meta, NULL, NULL
    FROM metas_municipios
        UNPIVOT INCLUDE NULLS (meta FOR name IN (COLUMNS('^meta_alfabetizacao_')))
    WHERE rede = 'Municipal' AND id_municipio IS NOT NULL
)
SELECT * EXCLUDE (recebido_em)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY id_municipio, ano_meta
    ORDER BY safra DESC, recebido_em DESC, id_mensagem DESC, meta_alfabetizacao DESC) = 1
