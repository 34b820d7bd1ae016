-- Each linked account's sponsor, root and generation.
-- uses: uplines
SELECT
    account_id,
    any_value(ancestor) FILTER (steps = 1) AS sponsor_id,
    any_value(ancestor) FILTER (is_root) AS root_id,
    any_value(steps) FILTER (is_root) AS generation
FROM uplines
GROUP BY account_id
