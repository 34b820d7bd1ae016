-- The three reports stacked, with ASCII case ignored in orders, codes and statuses.
-- uses: case_folded_rewards, case_folded_overrides
WITH rewards AS (FROM case_folded_rewards), override_orders AS (FROM case_folded_overrides)
SELECT * FROM (${daily_report_run})
