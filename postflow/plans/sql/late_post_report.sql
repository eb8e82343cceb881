SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS window_start, count(*) AS posts,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 600000000) AS late,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM social_posts GROUP BY 1
