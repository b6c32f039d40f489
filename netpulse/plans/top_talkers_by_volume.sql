-- Bytes and packets per address pair, service and UTC hour over the 7 days before 2026-03-16.
SELECT src_ip, dst_ip, service,
       date_trunc('hour', window_start AT TIME ZONE 'UTC') AS hour,
       CAST(sum(total_bytes) AS BIGINT) AS total_bytes,
       CAST(sum(packet_count) AS BIGINT) AS total_packets
FROM traffic_stats
WHERE window_start >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
GROUP BY ALL
ORDER BY total_bytes DESC NULLS LAST, src_ip NULLS LAST, dst_ip NULLS LAST, service NULLS LAST, hour
