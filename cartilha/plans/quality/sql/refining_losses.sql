-- Raw values that refining turns into nulls.
WITH results AS (
    SELECT 'alunos' AS table_name, rede, id_municipio AS place, left(place, 2) AS state FROM alunos
    UNION ALL SELECT 'municipios', rede, id_municipio, left(id_municipio, 2) FROM municipios
    UNION ALL SELECT 'alfabetizacao', rede, sigla_uf, codigo_uf
        FROM alfabetizacao LEFT JOIN estados USING (sigla_uf)
    UNION ALL SELECT unnest(['alunos', 'municipios', 'alfabetizacao']), NULL, NULL, NULL
),
targets AS (
    SELECT 'metas_municipios' AS table_name, rede, nivel_alfabetizacao AS nivel
        FROM metas_municipios
    UNION ALL SELECT 'metas_uf', rede, nivel_alfabetizacao FROM metas_uf
    UNION ALL SELECT 'metas_brasil', rede, nivel_alfabetizacao FROM metas_brasil
    UNION ALL SELECT unnest(['metas_municipios', 'metas_uf', 'metas_brasil']), NULL, NULL
)
SELECT table_name, 'rede' AS column_name, 'rede_nome' AS refined_column,
    count(rede) AS filled_values, count(*) FILTER (rede NOT SIMILAR TO '[0-6]') AS lost_values
FROM results GROUP BY table_name
UNION ALL
SELECT table_name, if(table_name = 'alfabetizacao', 'sigla_uf', 'id_municipio'), 'regiao',
    count(place), count(place) - count(regiao)
FROM results LEFT JOIN estados ON codigo_uf = state GROUP BY table_name
UNION ALL
SELECT table_name, 'rede', 'rede_codigo', count(rede), count(*) FILTER (
    rede NOT IN ('Total', 'Federal', 'Estadual', 'Municipal', 'Privada', 'Pública'))
FROM targets GROUP BY table_name
UNION ALL
SELECT table_name, 'nivel_alfabetizacao', 'nivel_alfabetizacao', count(nivel),
    count(nivel) - count(try_cast(nivel AS INTEGER)) FILTER (nivel SIMILAR TO ' *[+-]?\d+ *')
FROM targets GROUP BY table_name
