-- traffic_stats after replacing 2026-03-10 to 2026-03-12 by a rollup of the stored packets whose time falls on those dates.
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, src_ip, dst_ip, service, packet_count, total_bytes, avg_packet_size, max_packet_size, min_packet_size, processed_at AT TIME ZONE 'UTC' AS processed_at, window_date
FROM traffic_stats
WHERE window_date IS NULL OR window_date < DATE '2026-03-10' OR window_date > DATE '2026-03-12'
UNION ALL
SELECT time_bucket(INTERVAL 1 MINUTE, packet_timestamp AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, packet_timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
       src_ip, dst_ip, service, count(*) AS packet_count, CAST(sum(length) AS BIGINT) AS total_bytes,
       avg(length) AS avg_packet_size, max(length) AS max_packet_size, min(length) AS min_packet_size,
       TIMESTAMP '2026-03-16 00:00:00' AS processed_at,
       CAST(time_bucket(INTERVAL 1 MINUTE, packet_timestamp AT TIME ZONE 'UTC') AS DATE) AS window_date
FROM raw_packets
WHERE CAST(packet_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'
GROUP BY ALL
