-- Minute rows of the day before 2026-03-16 more than 3 deviations from their pair's 7-day mean.
WITH baseline AS (
  SELECT src_ip, dst_ip, avg(total_bytes) AS avg_bytes, stddev_samp(total_bytes) AS stddev_bytes
  FROM traffic_stats
  WHERE window_start >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
  GROUP BY ALL
), scored AS (
  SELECT t.window_start AT TIME ZONE 'UTC' AS window_start, t.src_ip, t.dst_ip, t.service, t.total_bytes,
         b.avg_bytes, (t.total_bytes - b.avg_bytes) / NULLIF(b.stddev_bytes, 0) AS z_score
  FROM traffic_stats t JOIN baseline b ON t.src_ip = b.src_ip AND t.dst_ip = b.dst_ip
  WHERE t.window_start >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT * FROM scored WHERE abs(z_score) > 3 ORDER BY z_score DESC
