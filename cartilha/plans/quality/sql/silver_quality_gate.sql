-- The eight rules of the gate.
WITH blocking (rule_id, found) AS (
    SELECT 'Q1', count(*) FROM municipios WHERE rede = '3' AND id_municipio IS NULL
    UNION ALL SELECT 'Q2', count(*) FROM municipios WHERE length(id_municipio) <> 7
    UNION ALL SELECT 'Q3', count(*)
        FROM (SELECT 1 FROM municipios GROUP BY ano, id_municipio, rede HAVING count(*) > 1)
    UNION ALL SELECT 'Q4', count(DISTINCT [id_municipio])
        FROM municipios ANTI JOIN estados ON codigo_uf = left(id_municipio, 2)
    UNION ALL SELECT 'Q5', count(*) FROM alunos
        WHERE alfabetizado = if(proficiencia >= 743, '0', '1') AND proficiencia IS NOT NULL
),
rules (rule_id, severidade, found, second_figure, aprovado) AS (
    SELECT rule_id, 'bloqueante', found,
        CASE WHEN rule_id = 'Q5' THEN (SELECT count(proficiencia) FROM alunos) END, found = 0
    FROM blocking
    UNION ALL
    SELECT 'Q6', 'alerta', count(DISTINCT id_municipio) AS ids, count(DISTINCT ano) AS years,
        ids = 5550 AND years = 2
    FROM municipios
    UNION ALL
    SELECT 'Q7', 'alerta', count(*), NULL, count(*) = 0
    FROM municipios WHERE (ano = 2024) <> (list_count([*COLUMNS('^proporcao')]) > 0)
    UNION ALL
    SELECT 'Q8', 'bloqueante', count(*), count(*), true FROM municipios
)
SELECT *, if((SELECT max(found) FROM blocking) > 0, 'REPROVADA', 'APROVADA') AS situacao
FROM rules
