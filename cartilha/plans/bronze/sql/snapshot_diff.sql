-- Keys that were added, removed or changed between two extractions.
WITH conformed AS (
    SELECT * REPLACE (
        CASE WHEN rede = trunc(rede) THEN rede::HUGEINT::VARCHAR END AS rede,
        CASE WHEN taxa_alfabetizacao SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
                AND isfinite(try_cast(taxa_alfabetizacao AS DOUBLE))
            THEN try_cast(taxa_alfabetizacao AS DOUBLE) END AS taxa_alfabetizacao)
    FROM municipios_reextracao
),
sides AS (
    SELECT false AS is_new, * FROM municipios
    UNION ALL BY NAME SELECT true AS is_new, * FROM conformed
),
keys AS (
    SELECT ano, id_municipio, serie, rede,
        count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
        max(taxa_alfabetizacao) FILTER (NOT is_new) AS old_rate,
        max(taxa_alfabetizacao) FILTER (is_new) AS new_rate,
        list_sort(list(DISTINCT [taxa_alfabetizacao, media_portugues]) FILTER (NOT is_new)) AS was,
        list_sort(list(DISTINCT [taxa_alfabetizacao, media_portugues]) FILTER (is_new)) AS now
    FROM sides
    GROUP BY ALL
)
SELECT ano, id_municipio, serie, rede,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
        ELSE 'changed' END AS change_type,
    old_rows, new_rows, old_rate, new_rate
FROM keys
WHERE was IS DISTINCT FROM now
