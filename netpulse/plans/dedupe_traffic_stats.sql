-- Minute rows collapsed to one per window, pair and service: latest write, then most packets, then most bytes.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY window_start, src_ip, dst_ip, service
           ORDER BY processed_at DESC, packet_count DESC, total_bytes DESC NULLS LAST) AS rn
  FROM traffic_stats
)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
       src_ip, dst_ip, service, packet_count, total_bytes, avg_packet_size, max_packet_size, min_packet_size,
       processed_at AT TIME ZONE 'UTC' AS processed_at, window_date
FROM ranked WHERE rn = 1
