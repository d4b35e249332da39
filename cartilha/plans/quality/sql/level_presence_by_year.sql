-- Results with and without the level distribution.
WITH results AS (
    SELECT ano, list_count(list_value(*COLUMNS('^proporcao'))) AS filled FROM municipios
)
SELECT ano, count(*) FILTER (filled > 0) AS with_levels,
    count(*) FILTER (filled = 0) AS without_levels,
    count(*) FILTER (filled BETWEEN 1 AND 8) AS incomplete,
    CASE WHEN ano = 2024 THEN without_levels WHEN ano <> 2024 THEN with_levels
        ELSE 0 END AS unexpected
FROM results
GROUP BY ano
