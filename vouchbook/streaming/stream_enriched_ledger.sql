-- The enriched rows of every inserted entry. The change id passes through in place of the entry id.
WITH inserts AS (
    SELECT DISTINCT * FROM reward_changes WHERE change_type = 'insert'
),
rewards AS (
    SELECT * REPLACE (change_id AS reward_id) FROM inserts
)
SELECT change_id, enriched.* REPLACE (inserts.reward_id AS reward_id)
FROM (${enriched_ledger}) AS enriched
JOIN inserts ON change_id = enriched.reward_id
