-- Per UTC hour and source, DNS queries with a label of 40+ characters or a name of 100+ (tunnel-like).
WITH named AS (
  SELECT date_trunc('hour', packet_timestamp AT TIME ZONE 'UTC') AS hour, src_ip,
         lower(regexp_replace(regexp_replace(dns_query, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '\.+$', '')) AS name
  FROM raw_packets
  WHERE packet_timestamp IS NOT NULL
), kept AS (
  SELECT * FROM named WHERE name IS NOT NULL AND name <> ''
)
SELECT hour, src_ip, count(*) AS queries,
       CAST(sum(CASE WHEN list_max(list_transform(string_split(name, '.'), lambda x: length(x))) >= 40
                      OR length(name) >= 100 THEN 1 ELSE 0 END) AS BIGINT) AS tunnel_like,
       count(DISTINCT name) AS distinct_names,
       max(length(name)) AS longest_name
FROM kept
GROUP BY ALL
HAVING tunnel_like > 0
ORDER BY tunnel_like DESC, hour, src_ip NULLS LAST
