-- Nulls per raw table and column.
WITH filled (table_name, row_count, column_name, filled) AS (
    SELECT 'alfabetizacao', *
        FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM alfabetizacao)
            ON COLUMNS(* EXCLUDE (n)))
    UNION ALL SELECT 'municipios', *
        FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM municipios)
            ON COLUMNS(* EXCLUDE (n)))
    UNION ALL SELECT 'alunos', *
        FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM alunos)
            ON COLUMNS(* EXCLUDE (n)))
    UNION ALL SELECT 'metas_brasil', *
        FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM metas_brasil)
            ON COLUMNS(* EXCLUDE (n)))
    UNION ALL SELECT 'metas_uf', *
        FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM metas_uf)
            ON COLUMNS(* EXCLUDE (n)))
    UNION ALL SELECT 'metas_municipios', *
        FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM metas_municipios)
            ON COLUMNS(* EXCLUDE (n)))
    UNION ALL SELECT 'dicionario', *
        FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM dicionario)
            ON COLUMNS(* EXCLUDE (n)))
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
    100 * null_count / nullif(row_count, 0) AS null_pct
FROM filled
