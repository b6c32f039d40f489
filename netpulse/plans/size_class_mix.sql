-- Packets and bytes by service and size class over all stored packets.
SELECT service, packet_size_category, count(*) AS packets, CAST(sum(length) AS BIGINT) AS total_bytes
FROM raw_packets
GROUP BY ALL
