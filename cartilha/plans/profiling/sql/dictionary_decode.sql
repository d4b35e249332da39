-- Listed and used codes with their labels and rows.
WITH cells (table_name, column_name, code_value) AS (
    SELECT 'uf', * FROM (UNPIVOT (
        SELECT rede, serie FROM alfabetizacao
    ) ON COLUMNS(*))
    UNION ALL SELECT 'municipio', * FROM (UNPIVOT (
        SELECT rede, serie FROM municipios
    ) ON COLUMNS(*))
    UNION ALL SELECT 'alunos', * FROM (UNPIVOT (
        SELECT rede, serie, presenca, preenchimento_caderno, alfabetizado FROM alunos
    ) ON COLUMNS(*))
),
used (id_tabela, nome_coluna, chave, n) AS (
    SELECT *, count(*) FROM cells GROUP BY ALL
),
listed AS (
    SELECT id_tabela, nome_coluna, chave, min(valor) AS valor
    FROM dicionario
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT id_tabela, nome_coluna, chave, valor, coalesce(n, 0) AS row_count,
    CASE WHEN valor IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'unused'
        ELSE 'decoded' END AS status
FROM listed FULL JOIN used USING (id_tabela, nome_coluna, chave)
