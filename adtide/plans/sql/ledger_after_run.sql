WITH configured AS (SELECT DISTINCT account_id FROM ad_accounts WHERE account_status = 1),
complete AS (
  SELECT api_id, dt FROM service_responses
  WHERE snapshot = '2026-04-01' AND attempt BETWEEN 1 AND 5 AND status = 'Job Completed'
    AND account_id IN (SELECT account_id FROM configured)
  GROUP BY api_id, dt, attempt
  HAVING count(DISTINCT account_id) = (SELECT count(*) FROM configured)
),
staged AS (
  SELECT api_id, dt FROM complete
  UNION SELECT writer_id, dt FROM commit_marks WHERE snapshot = '2026-04-01' AND dt IS NOT NULL
),
calls AS (
  SELECT c.*, s.dt IS NOT NULL AS staged, CAST(created_at AS DATE) = DATE '2026-04-01' AS today
  FROM api_calls c LEFT JOIN staged s ON s.api_id = c.api_id AND s.dt = c.dt
),
down AS (
  SELECT max(call_id) AS call_id FROM calls WHERE downloaded = 0 AND (today OR required = 1) GROUP BY api_id, dt
),
fetched AS (
  SELECT * REPLACE (CASE WHEN staged AND call_id IN (FROM down) THEN 1 ELSE downloaded END AS downloaded) FROM calls
),
up AS (
  SELECT max(call_id) AS call_id FROM fetched WHERE downloaded = 1 AND uploaded = 0 AND today GROUP BY api_id, dt
)
SELECT call_id, api_id, dt, call_id IN (FROM down) AS download_started, downloaded,
  call_id IN (FROM up) AS upload_started, CASE WHEN staged AND call_id IN (FROM up) THEN 1 ELSE uploaded END AS uploaded
FROM fetched
