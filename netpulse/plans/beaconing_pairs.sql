-- Address pairs whose active minutes in the day before 2026-03-16 recur at a near-constant interval.
WITH minutes AS (
  SELECT DISTINCT src_ip, dst_ip, window_start AT TIME ZONE 'UTC' AS minute
  FROM traffic_stats
  WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND window_start >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
), gaps AS (
  SELECT src_ip, dst_ip,
         epoch(minute - lag(minute) OVER (PARTITION BY src_ip, dst_ip ORDER BY minute)) / 60.0 AS gap
  FROM minutes
), per_pair AS (
  SELECT src_ip, dst_ip, count(*) AS active_minutes, count(gap) FILTER (gap > 1) AS gaps,
         avg(gap) FILTER (gap > 1) AS mean_gap_minutes,
         stddev_samp(gap) FILTER (gap > 1) / avg(gap) FILTER (gap > 1) AS gap_cv
  FROM gaps GROUP BY ALL
)
SELECT * FROM per_pair WHERE gaps >= 10 AND gap_cv <= 0.1 ORDER BY gap_cv, src_ip, dst_ip
