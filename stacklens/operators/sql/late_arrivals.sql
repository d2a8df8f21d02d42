WITH c AS (SELECT DISTINCT capture_id, fetched_at, ingested_at FROM crawl_captures)
SELECT CAST(fetched_at AS DATE) AS fetch_date,
  count(*) AS n_captures,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fetched_at) >= 86400000000) AS n_late,
  max(epoch_us(ingested_at) - epoch_us(fetched_at)) / 3600000000.0 AS max_lag_hours
FROM c GROUP BY 1
