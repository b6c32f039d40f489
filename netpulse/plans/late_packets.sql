-- Topic records whose one-minute window had closed under the 5-minute watermark when they arrived.
WITH decoded AS (
  SELECT "partition", "offset", "timestamp" AS kafka_ts, j,
         CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts_text,
         CASE WHEN json_type(j, '$.src_ip') = 'VARCHAR' THEN json_extract_string(j, '$.src_ip') END AS src_ip,
         CASE WHEN json_type(j, '$.dst_ip') = 'VARCHAR' THEN json_extract_string(j, '$.dst_ip') END AS dst_ip,
         CASE WHEN json_type(j, '$.dst_port') IN ('UBIGINT', 'BIGINT')
               AND TRY_CAST(json_extract(j, '$.dst_port') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract(j, '$.dst_port') AS INTEGER) END AS dst_port
  FROM (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
    FROM (SELECT *, TRY(decode(value)) AS txt FROM wire_messages)
  )
), timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
               AND TRY_CAST(substr(ts_text, 12, 2) AS INTEGER) <= 23
              THEN TRY_CAST(replace(replace(ts_text, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END AS packet_ts
  FROM decoded
), watermarked AS (
  SELECT *,
         max(packet_ts) OVER (ORDER BY kafka_ts, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTE AS wm
  FROM timed
)
SELECT "partition", "offset", packet_ts AT TIME ZONE 'UTC' AS packet_timestamp, kafka_ts AT TIME ZONE 'UTC' AS kafka_timestamp,
       src_ip, dst_ip,
       CASE dst_port WHEN 80 THEN 'HTTP' WHEN 443 THEN 'HTTPS' WHEN 53 THEN 'DNS' WHEN 22 THEN 'SSH'
            WHEN 21 THEN 'FTP' WHEN 25 THEN 'SMTP' WHEN 3306 THEN 'MySQL' WHEN 5432 THEN 'PostgreSQL'
            ELSE 'Other' END AS service,
       wm AT TIME ZONE 'UTC' AS watermark
FROM watermarked
WHERE packet_ts IS NOT NULL AND wm IS NOT NULL
  AND time_bucket(INTERVAL 1 MINUTE, packet_ts AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE <= wm AT TIME ZONE 'UTC'
