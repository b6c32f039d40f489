-- Stored packets whose source is a dotted-quad address inside 192.168.1.0/24.
WITH parsed AS (
  SELECT *, string_split(src_ip, '.') AS parts
  FROM raw_packets
  WHERE regexp_full_match(src_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
)
SELECT packet_timestamp AT TIME ZONE 'UTC' AS packet_timestamp, capture_timestamp AT TIME ZONE 'UTC' AS capture_timestamp, processing_time AT TIME ZONE 'UTC' AS processing_time, kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp, length, src_ip, dst_ip, protocol, ttl, src_port, dst_port, tcp_flags, transport, dns_query, http_host, http_method, is_outbound, packet_size_category, src_ip_class, service, packet_date
FROM parsed
WHERE CAST(parts[4] AS INT) <= 255
  AND CAST(parts[1] AS INT) = 192 AND CAST(parts[2] AS INT) = 168 AND CAST(parts[3] AS INT) = 1
