-- Minutes of the day before 2026-03-16 (10+ packets) whose transport shares differ by 0.5+ from the pair's 7-day shares.
WITH timed AS (
  SELECT * FROM raw_packets WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
), base AS (
  SELECT src_ip, dst_ip,
         avg(CASE WHEN transport = 'TCP' THEN 1.0 ELSE 0.0 END) AS base_tcp_share,
         avg(CASE WHEN transport = 'UDP' THEN 1.0 ELSE 0.0 END) AS base_udp_share
  FROM timed WHERE packet_timestamp >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
  GROUP BY ALL
), minutes AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, packet_timestamp AT TIME ZONE 'UTC') AS minute, src_ip, dst_ip,
         count(*) AS packets,
         avg(CASE WHEN transport = 'TCP' THEN 1.0 ELSE 0.0 END) AS tcp_share,
         avg(CASE WHEN transport = 'UDP' THEN 1.0 ELSE 0.0 END) AS udp_share
  FROM timed WHERE packet_timestamp >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
  GROUP BY ALL
), scored AS (
  SELECT m.minute, m.src_ip, m.dst_ip, m.packets, m.tcp_share, m.udp_share, b.base_tcp_share, b.base_udp_share,
         greatest(abs(m.tcp_share - b.base_tcp_share), abs(m.udp_share - b.base_udp_share),
                  abs((1.0 - m.tcp_share - m.udp_share) - (1.0 - b.base_tcp_share - b.base_udp_share))) AS shift
  FROM minutes m JOIN base b ON m.src_ip = b.src_ip AND m.dst_ip = b.dst_ip
  WHERE m.packets >= 10
)
SELECT * FROM scored WHERE shift >= 0.5 ORDER BY shift DESC, minute, src_ip, dst_ip
