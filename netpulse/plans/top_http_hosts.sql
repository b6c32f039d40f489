-- The 20 most requested HTTP hosts in stored packets, ignoring case, port, edge white space and trailing dots.
WITH named AS (
  SELECT lower(regexp_replace(regexp_replace(regexp_replace(http_host,
             '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), ':[0-9]+$', ''), '\.+$', '')) AS host,
         src_ip
  FROM raw_packets
)
SELECT host, count(*) AS packets, count(DISTINCT src_ip) AS sources
FROM named WHERE host IS NOT NULL AND host <> ''
GROUP BY ALL
ORDER BY packets DESC, host
LIMIT 20
