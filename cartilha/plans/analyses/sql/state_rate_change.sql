-- Each state's mean municipal rate in 2023 and 2024.
WITH means AS (
    SELECT sigla_uf, avg(taxa_alfabetizacao) FILTER (ano = 2023) AS earlier,
        avg(taxa_alfabetizacao) FILTER (ano = 2024) AS later
    FROM municipios JOIN estados ON codigo_uf = left(id_municipio, 2)
    WHERE rede = '3'
    GROUP BY sigla_uf
    HAVING bool_or(ano = 2023) AND bool_or(ano = 2024)
)
SELECT sigla_uf, round(earlier, 1) AS taxa_2023, round(later, 1) AS taxa_2024,
    round(later - earlier, 1) AS variacao
FROM means
ORDER BY variacao DESC
