-- Every topic record's JSON value as the 14 wire fields with strict JSON typing, plus the broker time.
WITH decoded AS (
  SELECT "partition", "offset", "timestamp" AS kafka_ts,
         CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS timestamp,
         CASE WHEN json_type(j, '$.length') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(j, '$.length') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.length') AS INTEGER) END AS length,
         CASE WHEN json_type(j, '$.capture_timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.capture_timestamp') END AS capture_timestamp,
         CASE WHEN json_type(j, '$.src_ip') = 'VARCHAR' THEN json_extract_string(j, '$.src_ip') END AS src_ip,
         CASE WHEN json_type(j, '$.dst_ip') = 'VARCHAR' THEN json_extract_string(j, '$.dst_ip') END AS dst_ip,
         CASE WHEN json_type(j, '$.protocol') = 'VARCHAR' THEN json_extract_string(j, '$.protocol') END AS protocol,
         CASE WHEN json_type(j, '$.ttl') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(j, '$.ttl') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.ttl') AS INTEGER) END AS ttl,
         CASE WHEN json_type(j, '$.src_port') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(j, '$.src_port') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.src_port') AS INTEGER) END AS src_port,
         CASE WHEN json_type(j, '$.dst_port') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(j, '$.dst_port') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.dst_port') AS INTEGER) END AS dst_port,
         CASE WHEN json_type(j, '$.tcp_flags') = 'VARCHAR' THEN json_extract_string(j, '$.tcp_flags') END AS tcp_flags,
         CASE WHEN json_type(j, '$.transport') = 'VARCHAR' THEN json_extract_string(j, '$.transport') END AS transport,
         CASE WHEN json_type(j, '$.dns_query') = 'VARCHAR' THEN json_extract_string(j, '$.dns_query') END AS dns_query,
         CASE WHEN json_type(j, '$.http_host') = 'VARCHAR' THEN json_extract_string(j, '$.http_host') END AS http_host,
         CASE WHEN json_type(j, '$.http_method') = 'VARCHAR' THEN json_extract_string(j, '$.http_method') END AS http_method
  FROM (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
    FROM (SELECT *, TRY(decode(value)) AS txt FROM wire_messages)
  )
)
SELECT "partition", "offset", kafka_ts AT TIME ZONE 'UTC' AS kafka_timestamp, timestamp, length, capture_timestamp, src_ip, dst_ip, protocol, ttl, src_port, dst_port, tcp_flags, transport, dns_query, http_host, http_method
FROM decoded
