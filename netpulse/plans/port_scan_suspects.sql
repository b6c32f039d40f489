-- Sources reaching at least 100 distinct destination ports within one UTC minute of stored packets.
SELECT time_bucket(INTERVAL 1 MINUTE, packet_timestamp AT TIME ZONE 'UTC') AS minute, src_ip,
       count(DISTINCT dst_port) AS distinct_ports, count(DISTINCT dst_ip) AS distinct_hosts, count(*) AS packets,
       avg(CASE WHEN lower(regexp_replace(tcp_flags, '^0x0*', '')) = '2' THEN 1.0 ELSE 0.0 END) AS syn_share
FROM raw_packets
WHERE packet_timestamp IS NOT NULL AND src_ip IS NOT NULL AND dst_port IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT dst_port) >= 100
ORDER BY distinct_ports DESC, minute, src_ip
