-- From the topic records: minute rows of the day before 2026-03-16 beyond 3 deviations of their pair's 7-day mean.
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
),
enriched AS (
  SELECT "partition", "offset",
         CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?') AND TRY_CAST(substr(timestamp, 12, 2) AS INTEGER) <= 23 THEN TRY_CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END AS packet_ts,
         CASE WHEN regexp_full_match(capture_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?') AND TRY_CAST(substr(capture_timestamp, 12, 2) AS INTEGER) <= 23 THEN TRY_CAST(replace(replace(capture_timestamp, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END AS capture_ts,
         kafka_ts, length, src_ip, dst_ip, protocol, ttl, src_port, dst_port, tcp_flags, transport,
         dns_query, http_host, http_method,
         coalesce(starts_with(src_ip, '192.168.') OR starts_with(src_ip, '10.'), false) AS is_outbound,
         CASE WHEN length < 100 THEN 'small' WHEN length < 1000 THEN 'medium' ELSE 'large' END AS packet_size_category,
         CASE WHEN starts_with(src_ip, '10.') THEN 'A' WHEN starts_with(src_ip, '172.') THEN 'B'
              WHEN starts_with(src_ip, '192.168.') THEN 'C' ELSE 'Public' END AS src_ip_class,
         CASE dst_port WHEN 80 THEN 'HTTP' WHEN 443 THEN 'HTTPS' WHEN 53 THEN 'DNS' WHEN 22 THEN 'SSH'
              WHEN 21 THEN 'FTP' WHEN 25 THEN 'SMTP' WHEN 3306 THEN 'MySQL' WHEN 5432 THEN 'PostgreSQL'
              ELSE 'Other' END AS service
  FROM decoded
),
rolled AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, packet_ts AT TIME ZONE 'UTC') AS window_start,
         src_ip, dst_ip, service, count(*) AS packet_count, CAST(sum(length) AS BIGINT) AS total_bytes
  FROM enriched WHERE packet_ts IS NOT NULL
  GROUP BY ALL
),
baseline AS (
  SELECT src_ip, dst_ip, avg(total_bytes) AS avg_bytes, stddev_samp(total_bytes) AS stddev_bytes
  FROM rolled WHERE window_start >= TIMESTAMP '2026-03-09 00:00:00'
  GROUP BY ALL
), scored AS (
  SELECT r.window_start, r.src_ip, r.dst_ip, r.service, r.total_bytes, b.avg_bytes,
         (r.total_bytes - b.avg_bytes) / NULLIF(b.stddev_bytes, 0) AS z_score
  FROM rolled r JOIN baseline b ON r.src_ip = b.src_ip AND r.dst_ip = b.dst_ip
  WHERE r.window_start >= TIMESTAMP '2026-03-15 00:00:00'
)
SELECT * FROM scored WHERE abs(z_score) > 3 ORDER BY z_score DESC
