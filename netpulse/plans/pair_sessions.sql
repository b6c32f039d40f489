-- Sessions of address-pair activity: runs of active minutes at most 5 minutes apart, services pooled.
WITH minutes AS (
  SELECT src_ip, dst_ip, window_start AT TIME ZONE 'UTC' AS minute,
         CAST(sum(packet_count) AS BIGINT) AS packets, CAST(sum(total_bytes) AS BIGINT) AS total_bytes
  FROM traffic_stats
  GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN lag(minute) OVER w IS NULL OR minute - lag(minute) OVER w > INTERVAL 5 MINUTE
                 THEN 1 ELSE 0 END AS opens
  FROM minutes
  WINDOW w AS (PARTITION BY src_ip, dst_ip ORDER BY minute)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY src_ip, dst_ip ORDER BY minute ROWS UNBOUNDED PRECEDING) AS session_no
  FROM flagged
)
SELECT src_ip, dst_ip, min(minute) AS session_start, max(minute) + INTERVAL 1 MINUTE AS session_end,
       count(*) AS active_minutes, CAST(sum(packets) AS BIGINT) AS packets, CAST(sum(total_bytes) AS BIGINT) AS total_bytes
FROM numbered
GROUP BY src_ip, dst_ip, session_no
