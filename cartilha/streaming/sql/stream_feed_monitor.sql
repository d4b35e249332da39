-- The correction feed by day and origin.
WITH events_once AS (
    SELECT DISTINCT id_evento, publicado_em::DATE AS event_date, origem,
        CASE WHEN ano || id_municipio || serie || rede IS NOT NULL THEN operacao END AS operation,
        (epoch_us(recebido_em) - epoch_us(publicado_em)) / 1e6 AS delay
    FROM eventos_indicador
)
SELECT event_date, origem, count(*) AS event_count,
    count(*) FILTER (operation = 'upsert') AS upserts,
    count(*) FILTER (operation = 'delete') AS deletes, event_count - upserts - deletes AS unusable,
    count(*) FILTER (delay > 86400) AS late_events, max(delay) AS max_delay_seconds
FROM events_once
GROUP BY event_date, origem
