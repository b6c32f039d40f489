WITH stored AS (
  SELECT * FROM traffic_stats
  QUALIFY row_number() OVER (PARTITION BY window_start, src_ip, dst_ip, service
                             ORDER BY processed_at DESC, packet_count DESC, total_bytes DESC NULLS LAST) = 1
), label AS (
  SELECT window_start, src_ip, dst_ip, service, label FROM verdicts WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY window_start, src_ip, dst_ip, service
                             ORDER BY labeled_at DESC, verdict_id DESC) = 1
), scored AS (
  SELECT *, abs(total_bytes - avg(total_bytes) OVER pair) / nullif(stddev_samp(total_bytes) OVER pair, 0) AS score
  FROM stored WINDOW pair AS (PARTITION BY src_ip, dst_ip)
), judged AS (
  SELECT l.label, CASE WHEN s.src_ip IS NOT NULL AND s.dst_ip IS NOT NULL THEN s.score END AS score
  FROM scored s JOIN label l
    ON l.window_start = s.window_start AND l.service = s.service
   AND l.src_ip IS NOT DISTINCT FROM s.src_ip AND l.dst_ip IS NOT DISTINCT FROM s.dst_ip
), counted AS (
  SELECT t.threshold::DOUBLE AS threshold, count(*) FILTER (score > threshold) AS alerts,
         count(*) FILTER (score > threshold AND label = 'malicious') AS hits,
         count(*) FILTER (label = 'malicious') AS malicious
  FROM (VALUES (2), (3), (4), (5), (6)) t(threshold) LEFT JOIN judged ON true GROUP BY ALL
)
SELECT threshold, alerts, hits, hits / nullif(alerts, 0) AS precision, hits / nullif(malicious, 0) AS recall FROM counted
