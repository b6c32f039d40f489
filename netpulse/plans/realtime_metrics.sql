-- Per-minute distinct addresses, sums and mean of row averages over the hour before 2026-03-16.
SELECT date_trunc('minute', window_start AT TIME ZONE 'UTC') AS minute,
       count(DISTINCT src_ip) AS unique_sources,
       count(DISTINCT dst_ip) AS unique_destinations,
       CAST(sum(packet_count) AS BIGINT) AS total_packets,
       CAST(sum(total_bytes) AS BIGINT) AS total_bytes,
       avg(avg_packet_size) AS avg_packet_size
FROM traffic_stats
WHERE window_start >= TIMESTAMPTZ '2026-03-15 23:00:00+00'
GROUP BY ALL
ORDER BY minute DESC
