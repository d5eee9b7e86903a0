-- Each feed event once, with its times in UTC.
SELECT *, received_at > event_time + INTERVAL 24 HOURS AS late
FROM (
  SELECT DISTINCT ON (event_id) * REPLACE (
    make_timestamp(epoch_us(event_time)) AS event_time,
    make_timestamp(epoch_us(received_at)) AS received_at
  )
  FROM order_feed
)
