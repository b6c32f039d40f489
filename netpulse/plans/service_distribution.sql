-- Packets and bytes per service and UTC hour over the day before 2026-03-16.
SELECT service,
       date_trunc('hour', window_start AT TIME ZONE 'UTC') AS hour,
       CAST(sum(packet_count) AS BIGINT) AS packet_count,
       CAST(sum(total_bytes) AS BIGINT) AS total_bytes
FROM traffic_stats
WHERE window_start >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
GROUP BY ALL
ORDER BY hour DESC, total_bytes DESC NULLS LAST, service NULLS LAST
