-- The municipalities that have results.
SELECT DISTINCT id_municipio, left(id_municipio, 2) AS codigo_uf, sigla_uf, regiao,
    NULL::VARCHAR AS nome_municipio
FROM municipios LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
