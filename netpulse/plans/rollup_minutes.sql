-- One-minute statistics per address pair and service of all timed stored packets, clock 2026-03-16.
SELECT time_bucket(INTERVAL 1 MINUTE, packet_timestamp AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, packet_timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
       src_ip, dst_ip, service,
       count(*) AS packet_count,
       CAST(sum(length) AS BIGINT) AS total_bytes,
       avg(length) AS avg_packet_size,
       max(length) AS max_packet_size,
       min(length) AS min_packet_size,
       TIMESTAMP '2026-03-16 00:00:00' AS processed_at,
       CAST(time_bucket(INTERVAL 1 MINUTE, packet_timestamp AT TIME ZONE 'UTC') AS DATE) AS window_date
FROM raw_packets
WHERE packet_timestamp IS NOT NULL
GROUP BY ALL
