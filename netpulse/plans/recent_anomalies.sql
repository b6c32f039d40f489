-- Anomalous minute rows of the hour before 2026-03-16, scored against the 7-day pair baseline.
WITH baseline AS (
  SELECT src_ip, dst_ip, avg(total_bytes) AS avg_bytes, stddev_samp(total_bytes) AS stddev_bytes
  FROM traffic_stats
  WHERE window_start >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
  GROUP BY ALL
), scored AS (
  SELECT t.window_start, t.src_ip, t.dst_ip, t.service, t.total_bytes,
         b.avg_bytes, (t.total_bytes - b.avg_bytes) / NULLIF(b.stddev_bytes, 0) AS z_score
  FROM traffic_stats t JOIN baseline b ON t.src_ip = b.src_ip AND t.dst_ip = b.dst_ip
  WHERE t.window_start >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, src_ip, dst_ip, service, total_bytes, avg_bytes, z_score
FROM scored
WHERE abs(z_score) > 3 AND window_start >= TIMESTAMPTZ '2026-03-15 23:00:00+00'
ORDER BY z_score DESC
