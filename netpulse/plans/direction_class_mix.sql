-- Hourly packets and bytes by source address class and direction over all timed stored packets.
SELECT date_trunc('hour', packet_timestamp AT TIME ZONE 'UTC') AS hour, src_ip_class, is_outbound,
       count(*) AS packets, CAST(sum(length) AS BIGINT) AS total_bytes
FROM raw_packets
WHERE packet_timestamp IS NOT NULL
GROUP BY ALL
