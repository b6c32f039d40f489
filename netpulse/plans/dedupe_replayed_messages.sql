-- Topic records with resent copies collapsed to the earliest one per byte-equal key and value.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM wire_messages
)
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestampType
FROM ranked WHERE rn = 1
