-- Every topic record tagged ok or with its first fault, with its value as repaired UTF-8 text.
WITH src AS (
  SELECT "partition", "offset", value, TRY(decode(value)) AS txt FROM wire_messages
), parsed AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM src
)
SELECT "partition", "offset",
  CASE WHEN j IS NULL THEN 'not_json'
       WHEN (json_type(j, '$.timestamp') IS NOT NULL AND json_type(j, '$.timestamp') NOT IN ('NULL', 'VARCHAR'))
         OR (json_type(j, '$.length') IS NOT NULL AND json_type(j, '$.length') <> 'NULL' AND NOT (json_type(j, '$.length') IN ('UBIGINT', 'BIGINT') AND coalesce(TRY_CAST(json_extract(j, '$.length') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)))
         OR (json_type(j, '$.capture_timestamp') IS NOT NULL AND json_type(j, '$.capture_timestamp') NOT IN ('NULL', 'VARCHAR'))
         OR (json_type(j, '$.src_ip') IS NOT NULL AND json_type(j, '$.src_ip') NOT IN ('NULL', 'VARCHAR'))
         OR (json_type(j, '$.dst_ip') IS NOT NULL AND json_type(j, '$.dst_ip') NOT IN ('NULL', 'VARCHAR'))
         OR (json_type(j, '$.protocol') IS NOT NULL AND json_type(j, '$.protocol') NOT IN ('NULL', 'VARCHAR'))
         OR (json_type(j, '$.ttl') IS NOT NULL AND json_type(j, '$.ttl') <> 'NULL' AND NOT (json_type(j, '$.ttl') IN ('UBIGINT', 'BIGINT') AND coalesce(TRY_CAST(json_extract(j, '$.ttl') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)))
         OR (json_type(j, '$.src_port') IS NOT NULL AND json_type(j, '$.src_port') <> 'NULL' AND NOT (json_type(j, '$.src_port') IN ('UBIGINT', 'BIGINT') AND coalesce(TRY_CAST(json_extract(j, '$.src_port') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)))
         OR (json_type(j, '$.dst_port') IS NOT NULL AND json_type(j, '$.dst_port') <> 'NULL' AND NOT (json_type(j, '$.dst_port') IN ('UBIGINT', 'BIGINT') AND coalesce(TRY_CAST(json_extract(j, '$.dst_port') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)))
         OR (json_type(j, '$.tcp_flags') IS NOT NULL AND json_type(j, '$.tcp_flags') NOT IN ('NULL', 'VARCHAR'))
         OR (json_type(j, '$.transport') IS NOT NULL AND json_type(j, '$.transport') NOT IN ('NULL', 'VARCHAR'))
         OR (json_type(j, '$.dns_query') IS NOT NULL AND json_type(j, '$.dns_query') NOT IN ('NULL', 'VARCHAR'))
         OR (json_type(j, '$.http_host') IS NOT NULL AND json_type(j, '$.http_host') NOT IN ('NULL', 'VARCHAR'))
         OR (json_type(j, '$.http_method') IS NOT NULL AND json_type(j, '$.http_method') NOT IN ('NULL', 'VARCHAR')) THEN 'bad_field'
       WHEN (CASE WHEN regexp_full_match(CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?') AND TRY_CAST(substr(CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END, 12, 2) AS INTEGER) <= 23 THEN TRY_CAST(replace(replace(CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END) IS NULL THEN 'bad_time'
       ELSE 'ok' END AS status,
  txt AS raw_value
FROM parsed
