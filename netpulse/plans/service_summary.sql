-- Minute rows and bytes per service over the 24 hours before 2026-03-16.
SELECT service, count(*) AS connection_count, CAST(sum(total_bytes) AS BIGINT) AS total_bytes
FROM traffic_stats
WHERE window_start >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
GROUP BY ALL
ORDER BY total_bytes DESC NULLS LAST, service NULLS LAST
