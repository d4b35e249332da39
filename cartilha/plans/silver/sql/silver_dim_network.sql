-- Known and used network codes with their rows.
WITH networks (rede, rede_nome) AS (
    VALUES ('0', 'Total'), ('1', 'Federal'), ('2', 'Estadual'), ('3', 'Municipal'),
        ('4', 'Privada'), ('5', 'Pública'), ('6', 'Pública com Federal')
),
uses (rede, source) AS (
    SELECT rede, 'networks' FROM networks
    UNION ALL SELECT rede, 'alunos' FROM alunos
    UNION ALL SELECT rede, 'municipios' FROM municipios
    UNION ALL SELECT rede, 'alfabetizacao' FROM alfabetizacao
)
SELECT rede AS rede_codigo, rede_nome,
    CASE rede WHEN '0' THEN 'Total (Federal, Estadual, Municipal e Privada)'
        WHEN '5' THEN 'Pública (Estadual e Municipal)'
        WHEN '6' THEN 'Pública (Federal, Estadual e Municipal)'
        ELSE rede_nome END AS rede_descricao,
    count(*) FILTER (source = 'alunos') AS student_rows,
    count(*) FILTER (source = 'municipios') AS municipal_rows,
    count(*) FILTER (source = 'alfabetizacao') AS state_rows
FROM uses LEFT JOIN networks USING (rede)
GROUP BY ALL
