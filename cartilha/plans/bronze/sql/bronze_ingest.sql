-- Rows, columns and null cells of each raw table.
WITH filled (table_name, row_count, by_column) AS (
    SELECT 'alfabetizacao', n, list_value(*COLUMNS(* EXCLUDE (n)))
        FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM alfabetizacao)
    UNION ALL SELECT 'municipios', n, list_value(*COLUMNS(* EXCLUDE (n)))
        FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM municipios)
    UNION ALL SELECT 'alunos', n, list_value(*COLUMNS(* EXCLUDE (n)))
        FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM alunos)
    UNION ALL SELECT 'metas_brasil', n, list_value(*COLUMNS(* EXCLUDE (n)))
        FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM metas_brasil)
    UNION ALL SELECT 'metas_uf', n, list_value(*COLUMNS(* EXCLUDE (n)))
        FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM metas_uf)
    UNION ALL SELECT 'metas_municipios', n, list_value(*COLUMNS(* EXCLUDE (n)))
        FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM metas_municipios)
    UNION ALL SELECT 'dicionario', n, list_value(*COLUMNS(* EXCLUDE (n)))
        FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dicionario)
)
SELECT table_name, 'bronze/' || table_name AS folder, row_count,
    len(by_column)::INTEGER AS column_count,
    (row_count * len(by_column) - list_sum(by_column))::BIGINT AS null_cells
FROM filled
