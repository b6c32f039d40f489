-- Sources with packets in the day before 2026-03-16 (no upper bound) and none in the 7 days before that.
WITH fresh AS (
  SELECT src_ip, min(packet_timestamp) AT TIME ZONE 'UTC' AS first_seen, count(*) AS packets,
         CAST(sum(length) AS BIGINT) AS total_bytes, count(DISTINCT dst_ip) AS destinations
  FROM raw_packets
  WHERE src_ip IS NOT NULL AND packet_timestamp >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
  GROUP BY ALL
), before AS (
  SELECT DISTINCT src_ip FROM raw_packets
  WHERE src_ip IS NOT NULL AND packet_timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    AND packet_timestamp < TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT * FROM fresh WHERE src_ip NOT IN (SELECT src_ip FROM before)
ORDER BY packets DESC, src_ip
