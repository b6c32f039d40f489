-- Per UTC hour and source, DNS queries whose first labels average at least 3.5 bits of entropy per character.
WITH named AS (
  SELECT date_trunc('hour', packet_timestamp AT TIME ZONE 'UTC') AS hour, src_ip,
         lower(regexp_replace(regexp_replace(dns_query, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '\.+$', '')) AS name
  FROM raw_packets
  WHERE packet_timestamp IS NOT NULL
), labelled AS (
  SELECT hour, src_ip, name, split_part(name, '.', 1) AS first_label
  FROM named WHERE name IS NOT NULL AND name <> ''
), chars AS (
  SELECT *, list_transform(range(1, length(first_label) + 1), lambda i: substr(first_label, i, 1)) AS cs
  FROM labelled
), scored AS (
  SELECT *, CASE WHEN length(first_label) > 0 THEN
              0.0 - list_sum(list_transform(list_distinct(cs), lambda c:
                  (len(list_filter(cs, lambda x: x = c)) / length(first_label))
                  * log2(len(list_filter(cs, lambda x: x = c)) / length(first_label))))
            END AS bits
  FROM chars
)
SELECT hour, src_ip, count(*) AS queries, count(DISTINCT name) AS distinct_names,
       avg(bits) AS mean_bits, max(bits) AS max_bits
FROM scored
GROUP BY ALL
HAVING avg(bits) >= 3.5
ORDER BY mean_bits DESC, hour, src_ip NULLS LAST
