-- How the later extraction's columns differ, and what conforming them loses.
WITH conformed AS (
    SELECT * REPLACE (
        CASE WHEN rede = trunc(rede) THEN rede::HUGEINT::VARCHAR END AS rede,
        CASE WHEN taxa_alfabetizacao SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
                AND isfinite(try_cast(taxa_alfabetizacao AS DOUBLE))
            THEN try_cast(taxa_alfabetizacao AS DOUBLE) END AS taxa_alfabetizacao)
    FROM municipios_reextracao
),
types AS (
    SELECT table_name, column_name,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS kind
    FROM information_schema.columns
),
filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM municipios_reextracao)
    ON COLUMNS(*) INTO NAME column_name VALUE n
),
kept AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM conformed) ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT column_name, d.kind AS declared_type, f.kind AS found_type,
    CASE WHEN f.kind IS NULL THEN 'missing' WHEN d.kind IS NULL THEN 'extra'
        WHEN d.kind = f.kind THEN 'same' ELSE 'retyped' END AS status,
    coalesce(filled.n, 0) AS filled_values,
    coalesce(filled.n - if(d.kind IS NULL, 0, kept.n), 0) AS lost_values
FROM (FROM types WHERE table_name = 'municipios') d
FULL JOIN (FROM types WHERE table_name = 'municipios_reextracao') f USING (column_name)
LEFT JOIN filled USING (column_name)
LEFT JOIN kept USING (column_name)
