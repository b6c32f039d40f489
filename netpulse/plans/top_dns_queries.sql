-- The 20 most queried DNS names in stored packets, ignoring case, edge white space and trailing dots.
WITH named AS (
  SELECT lower(regexp_replace(regexp_replace(dns_query, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '\.+$', '')) AS query_name,
         src_ip
  FROM raw_packets
)
SELECT query_name, count(*) AS packets, count(DISTINCT src_ip) AS sources
FROM named WHERE query_name IS NOT NULL AND query_name <> ''
GROUP BY ALL
ORDER BY packets DESC, query_name
LIMIT 20
