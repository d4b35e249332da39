-- Every event once, with its day of receipt.
SELECT DISTINCT *, recebido_em::DATE AS landing_date FROM eventos_indicador
