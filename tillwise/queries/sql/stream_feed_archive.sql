SELECT event_time::DATE AS event_day, count(*) AS events, count(DISTINCT order_id) AS orders,
       count(*) FILTER (late) AS late_events,
       floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1e6)::BIGINT AS max_delay_seconds
FROM {{events}} GROUP BY ALL
