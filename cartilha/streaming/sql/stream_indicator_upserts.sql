-- The municipal results after all corrections.
WITH deciding AS (
    SELECT * FROM eventos_indicador
    WHERE operacao IN ('upsert', 'delete')
        AND COLUMNS(['ano', 'id_municipio', 'serie', 'rede']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_municipio, serie, rede ORDER BY publicado_em DESC, id_evento DESC) = 1
)
SELECT ano, id_municipio, serie, rede, taxa_alfabetizacao, media_portugues, id_evento
FROM deciding WHERE operacao = 'upsert'
UNION ALL
SELECT ano, id_municipio, serie, rede, taxa_alfabetizacao, media_portugues, NULL
FROM municipios ANTI JOIN deciding USING (ano, id_municipio, serie, rede)
