-- Every version of each result with its period.
WITH timeline AS (
    SELECT DISTINCT ano, id_municipio, serie, rede, id_evento, publicado_em, operacao,
        taxa_alfabetizacao
    FROM eventos_indicador WHERE operacao IN ('upsert', 'delete')
    UNION ALL
    SELECT ano, id_municipio, serie, rede, NULL, NULL, 'upsert', avg(taxa_alfabetizacao)
    FROM municipios GROUP BY ALL
)
SELECT ano, id_municipio, serie, rede,
    (count(*) FILTER (operacao = 'upsert') OVER life)::INTEGER AS version_number,
    id_evento, taxa_alfabetizacao, publicado_em AS valid_from,
    lead(publicado_em) OVER life AS valid_to, lead(publicado_em) OVER life IS NULL AS is_current
FROM timeline
WHERE COLUMNS(['ano', 'id_municipio', 'serie', 'rede']) IS NOT NULL
WINDOW life AS (
    PARTITION BY ano, id_municipio, serie, rede ORDER BY publicado_em NULLS FIRST, id_evento)
QUALIFY operacao = 'upsert'
