-- Packets and bytes per transport and service over the hour of stored packets before 2026-03-16.
SELECT transport, service, count(*) AS connection_count, CAST(sum(length) AS BIGINT) AS total_bytes
FROM raw_packets
WHERE packet_timestamp >= TIMESTAMPTZ '2026-03-15 23:00:00+00'
GROUP BY ALL
ORDER BY total_bytes DESC NULLS LAST, transport NULLS LAST, service NULLS LAST
