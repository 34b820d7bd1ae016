-- The scorecard of each run date, from the changes made before that date.
SELECT scorecard.*
FROM (SELECT DATE '2024-03-16' + unnest(range(7))::INT AS run_date) AS calendar,
LATERAL (
    WITH earlier_changes AS (FROM reward_changes WHERE changed_at < calendar.run_date),
    known_ledger AS (WITH reward_changes AS (FROM earlier_changes) FROM (${ledger_change_merge})),
    known_kpis AS (WITH rewards AS (FROM known_ledger) FROM (${kpis_by_run_date}))
    SELECT *
    FROM known_kpis
    WHERE as_of = calendar.run_date AND manager_name IN (SELECT manager_name FROM manager_roster)
) AS scorecard
