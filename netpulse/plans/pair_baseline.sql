-- Mean and sample deviation of per-minute bytes per address pair over the 7 days before 2026-03-16.
SELECT src_ip, dst_ip, avg(total_bytes) AS avg_bytes, stddev_samp(total_bytes) AS stddev_bytes
FROM traffic_stats
WHERE window_start >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
GROUP BY ALL
