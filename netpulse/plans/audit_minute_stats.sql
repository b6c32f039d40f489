WITH expected AS (
  SELECT date_trunc('minute', packet_timestamp) AS window_start, src_ip, dst_ip, service,
         count(*) AS packets, sum(length)::BIGINT AS bytes
  FROM raw_packets WHERE packet_timestamp IS NOT NULL GROUP BY ALL
), stored AS (
  SELECT window_start, src_ip, dst_ip, service, packet_count AS packets, total_bytes AS bytes FROM traffic_stats
  QUALIFY row_number() OVER (PARTITION BY window_start, src_ip, dst_ip, service
                             ORDER BY processed_at DESC, packet_count DESC, total_bytes DESC NULLS LAST) = 1
), matched AS (
  SELECT coalesce(e.window_start, s.window_start)::DATE AS stat_date, e.window_start IS NULL AS unexpected,
         s.window_start IS NULL AS missing, e.packets,
         e.packets = s.packets AND e.bytes IS NOT DISTINCT FROM s.bytes AS agree
  FROM expected e FULL JOIN stored s
    ON e.window_start = s.window_start AND e.service = s.service
   AND e.src_ip IS NOT DISTINCT FROM s.src_ip AND e.dst_ip IS NOT DISTINCT FROM s.dst_ip
)
SELECT stat_date, count(*) FILTER (NOT missing AND NOT unexpected AND agree) AS matching,
       count(*) FILTER (NOT missing AND NOT unexpected AND NOT agree) AS differing,
       count(*) FILTER (missing) AS missing, count(*) FILTER (unexpected) AS unexpected,
       coalesce(sum(packets) FILTER (missing), 0)::BIGINT AS missing_packets,
       count(*) FILTER (missing OR unexpected OR NOT agree) > 0 AS needs_backfill
FROM matched GROUP BY stat_date
