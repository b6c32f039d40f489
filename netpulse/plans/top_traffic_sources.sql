-- The 20 address pairs and services with most bytes in the hour before 2026-03-16.
SELECT src_ip, dst_ip, service,
       CAST(sum(total_bytes) AS BIGINT) AS total_traffic,
       CAST(sum(packet_count) AS BIGINT) AS total_packets
FROM traffic_stats
WHERE window_start >= TIMESTAMPTZ '2026-03-15 23:00:00+00'
GROUP BY ALL
ORDER BY total_traffic DESC NULLS LAST, src_ip NULLS LAST, dst_ip NULLS LAST, service NULLS LAST
LIMIT 20
