-- Every message with its status and typed fields.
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
)
SELECT id_mensagem, status, fields ->> 'id_municipio' AS id_municipio, fields ->> 'rede' AS rede,
    (fields ->> 'safra')::INTEGER AS safra, (fields ->> 'ano_meta')::INTEGER AS ano_meta,
    (fields ->> 'meta')::DOUBLE AS meta
FROM messages
