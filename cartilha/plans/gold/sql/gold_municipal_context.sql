-- Census and socio-economic figures per municipality and year, as known at the year's end.
WITH wanted AS (
    SELECT DISTINCT id_municipio, ano FROM municipios
    WHERE rede = '3' AND id_municipio IS NOT NULL AND ano IS NOT NULL
),
schools AS (
    SELECT *, docentes_formados BETWEEN 0 AND docentes AS credible FROM censo_escolar
    WHERE ano IS NOT NULL AND id_escola IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ano, id_escola ORDER BY id_registro DESC) = 1
),
census AS (
    SELECT id_municipio, ano, count(*) AS n, sum(matriculas) FILTER (matriculas > 0) AS pupils,
        100 * count(*) FILTER (localizacao = 'rural') / n AS rural_pct,
        100 * count(*) FILTER (list_contains(recursos, 'reforco')) / n AS tutoring_pct,
        100 * sum(docentes_formados) FILTER (credible)
            / nullif(sum(docentes) FILTER (credible), 0) AS trained_pct
    FROM schools WHERE rede = '3'
    GROUP BY id_municipio, ano
),
latest AS (
    SELECT w.id_municipio, w.ano, indicador, valor
    FROM wanted w JOIN indicadores_sociais i
        ON i.id_municipio = w.id_municipio AND i.ano <= w.ano AND year(divulgado_em) <= w.ano
    WHERE valor IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY w.id_municipio, w.ano, indicador
        ORDER BY i.ano DESC, divulgado_em DESC, id_registro DESC) = 1
),
social AS (
    PIVOT latest
    ON indicador IN ('populacao', 'renda_per_capita', 'pobreza_pct', 'analfabetismo_adulto_pct')
    USING max(valor)
)
SELECT id_municipio, ano, coalesce(n, 0) AS census_schools, coalesce(pupils, 0)::BIGINT AS enrolled,
    rural_pct, tutoring_pct, trained_pct,
    populacao, renda_per_capita, pobreza_pct, analfabetismo_adulto_pct
FROM wanted LEFT JOIN census USING (id_municipio, ano) LEFT JOIN social USING (id_municipio, ano)
