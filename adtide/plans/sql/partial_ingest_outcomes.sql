WITH configured AS (SELECT DISTINCT account_id FROM ad_accounts WHERE account_status = 1),
answers AS (
  SELECT DISTINCT snapshot, api_id, dt, attempt, account_id, status
  FROM service_responses WHERE attempt BETWEEN 1 AND 5
),
attempts AS (SELECT DISTINCT snapshot, api_id, dt, attempt FROM answers),
outcomes AS (
  SELECT t.*, c.account_id,
    CASE WHEN a.status = 'Job Completed' THEN 'completed' WHEN a.status IS NULL THEN 'missing' ELSE 'failed' END AS outcome
  FROM attempts t CROSS JOIN configured c LEFT JOIN answers a USING (snapshot, api_id, dt, attempt, account_id)
),
judged AS (
  SELECT *, bool_and(outcome = 'completed') OVER (PARTITION BY snapshot, api_id, dt, attempt) AS attempt_succeeded FROM outcomes
)
SELECT snapshot, api_id, dt, attempt, account_id, outcome, attempt_succeeded,
  bool_or(attempt_succeeded) OVER (PARTITION BY snapshot, api_id, dt) AS date_succeeded
FROM judged
