-- Each account with every account reached by following sponsors, and the fewest steps to it.
-- uses: referral_links
WITH RECURSIVE sponsors AS (
    SELECT dst AS invited, first(src ORDER BY create_time NULLS LAST, reward_id) AS sponsor
    FROM referral_links
    GROUP BY dst
),
walks (account_id, ancestor, path) AS (
    SELECT DISTINCT account, account, [account]
    FROM (SELECT unnest([src, dst]) AS account FROM referral_links)
    UNION ALL
    SELECT account_id, sponsor, list_append(path, sponsor)
    FROM walks
    JOIN sponsors ON invited = ancestor
    WHERE NOT list_contains(path, sponsor)
)
SELECT
    account_id, ancestor,
    (len(path) - 1)::INT AS steps,
    ancestor NOT IN (SELECT invited FROM sponsors) AS is_root
FROM walks
