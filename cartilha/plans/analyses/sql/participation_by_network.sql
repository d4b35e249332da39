-- Participation by year, state and network.
SELECT ano, sigla_uf, rede AS rede_codigo, count(*) AS students,
    count(*) FILTER (presenca = '1' AND preenchimento_caderno = '1') AS valid_students,
    count(*) FILTER (presenca = '0') AS absent,
    count(*) FILTER (presenca = '1' AND preenchimento_caderno = '0') AS blank_booklets,
    students - valid_students - absent - blank_booklets AS undetermined,
    100 * valid_students / students AS participation_pct
FROM alunos LEFT JOIN estados ON codigo_uf = left(id_municipio, 2)
GROUP BY ano, sigla_uf, rede
