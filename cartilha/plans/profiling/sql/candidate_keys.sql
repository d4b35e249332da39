-- Whether each candidate key is unique.
WITH keys (table_name, key_columns, row_count, distinct_keys) AS (
    SELECT 'alfabetizacao', 'ano,sigla_uf,rede', count(*),
        count(DISTINCT row(ano, sigla_uf, rede)) FROM alfabetizacao
    UNION ALL SELECT 'metas_uf', 'ano,sigla_uf,rede', count(*),
        count(DISTINCT row(ano, sigla_uf, rede)) FROM metas_uf
    UNION ALL SELECT 'municipios', 'ano,id_municipio,rede', count(*),
        count(DISTINCT row(ano, id_municipio, rede)) FROM municipios
    UNION ALL SELECT 'metas_municipios', 'ano,id_municipio,rede', count(*),
        count(DISTINCT row(ano, id_municipio, rede)) FROM metas_municipios
    UNION ALL SELECT 'metas_brasil', 'ano,rede', count(*),
        count(DISTINCT row(ano, rede)) FROM metas_brasil
    UNION ALL SELECT 'alunos', 'ano,id_aluno', count(*),
        count(DISTINCT row(ano, id_aluno)) FROM alunos
    UNION ALL SELECT 'alunos', 'id_aluno', count(*),
        count(DISTINCT row(id_aluno)) FROM alunos
)
SELECT *, row_count - distinct_keys AS surplus_rows, surplus_rows = 0 AS is_unique FROM keys
