-- The 20 pairs and services with most bytes in the hour before 2026-03-16 among sources in 192.168.1.0/24.
WITH parsed AS (
  SELECT *,
         regexp_matches(src_ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$') AS is_quad,
         string_split(src_ip, '.') AS parts
  FROM traffic_stats
  WHERE window_start >= TIMESTAMPTZ '2026-03-15 23:00:00+00'
), inside AS (
  SELECT * FROM parsed
  WHERE is_quad
    AND CAST(parts[1] AS INT) <= 255 AND CAST(parts[2] AS INT) <= 255
    AND CAST(parts[3] AS INT) <= 255 AND CAST(parts[4] AS INT) <= 255
    AND CAST(parts[1] AS INT) = 192 AND CAST(parts[2] AS INT) = 168 AND CAST(parts[3] AS INT) = 1
)
SELECT src_ip, dst_ip, service,
       CAST(sum(total_bytes) AS BIGINT) AS total_traffic,
       CAST(sum(packet_count) AS BIGINT) AS total_packets
FROM inside
GROUP BY ALL
ORDER BY total_traffic DESC NULLS LAST, src_ip NULLS LAST, dst_ip NULLS LAST, service NULLS LAST
LIMIT 20
