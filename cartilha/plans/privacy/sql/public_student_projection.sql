-- The public columns of the students.
SELECT ano, id_municipio, caderno, serie, rede, preenchimento_caderno, peso_aluno FROM alunos
