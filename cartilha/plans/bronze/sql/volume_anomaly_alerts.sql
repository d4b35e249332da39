-- Rows per year and state in two loads, with an alert beyond a fifth.
WITH sides AS (
    SELECT false AS is_new, ano, id_municipio FROM municipios
    UNION ALL SELECT true, ano, id_municipio FROM municipios_reextracao
)
SELECT ano, sigla_uf,
    count(*) FILTER (NOT is_new) AS previous_rows, count(*) FILTER (is_new) AS current_rows,
    100 * (current_rows - previous_rows) / nullif(previous_rows, 0) AS change_pct,
    CASE WHEN previous_rows = 0 THEN 'new' WHEN current_rows = 0 THEN 'gone'
        WHEN 5 * current_rows < 4 * previous_rows THEN 'drop'
        WHEN 5 * current_rows > 6 * previous_rows THEN 'surge' ELSE 'ok' END AS alert
FROM sides LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
GROUP BY ano, sigla_uf
