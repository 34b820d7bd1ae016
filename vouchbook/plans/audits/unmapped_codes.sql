-- Values of the coded fields that are no known code.
-- uses: live_rewards, code_labels
WITH found AS (
    UNPIVOT (SELECT create_time, order_type, channel_level, record_type FROM live_rewards)
    ON order_type, channel_level, record_type
    INTO NAME field_name VALUE code
),
unmapped AS (
    SELECT
        field_name, code,
        count(*) AS entries, min(create_time) AS first_seen, max(create_time) AS last_seen
    FROM found
    ANTI JOIN code_labels USING (field_name, code)
    GROUP BY field_name, code
)
SELECT unmapped.*, known.code AS likely_code
FROM unmapped
LEFT JOIN code_labels AS known
    ON known.field_name = unmapped.field_name
    AND lower(known.code) = translate(
        trim(unmapped.code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )
