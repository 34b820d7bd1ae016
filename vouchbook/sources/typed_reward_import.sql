-- Each text line with its numbers and time converted, and the fields that could not be.
WITH texts AS (
    SELECT
        line_id, order_num,
        trim(COLUMNS('^(reward_city_id|order_amount|reward|create_time|is_deleted)$'), ' ')
            AS '\1_text'
    FROM reward_dump
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(reward_city_id_text, '[+-]?[0-9]+')
            THEN try_cast(reward_city_id_text AS BIGINT) END AS reward_city_id,
        CASE WHEN regexp_full_match(order_amount_text, '[+-]?[0-9]+')
            THEN try_cast(order_amount_text AS BIGINT) END AS order_amount,
        CASE WHEN regexp_full_match(reward_text, '[+-]?[0-9]+')
            THEN try_cast(reward_text AS BIGINT) END AS reward,
        CASE WHEN create_time_text NOT LIKE '0000%' AND regexp_full_match(
            create_time_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
        ) THEN try_cast(create_time_text AS TIMESTAMP) END AS create_time,
        CASE WHEN regexp_full_match(is_deleted_text, '[+-]?[0-9]+')
            THEN try_cast(is_deleted_text AS INT) END AS is_deleted
    FROM texts
)
SELECT
    line_id, order_num, reward_city_id, order_amount, reward, create_time, is_deleted,
    concat_ws(
        ',',
        if(create_time IS NULL AND create_time_text <> '', 'create_time', NULL),
        if(is_deleted IS NULL AND is_deleted_text <> '', 'is_deleted', NULL),
        if(order_amount IS NULL AND order_amount_text <> '', 'order_amount', NULL),
        if(reward IS NULL AND reward_text <> '', 'reward', NULL),
        if(reward_city_id IS NULL AND reward_city_id_text <> '', 'reward_city_id', NULL)
    ) AS bad_fields,
    bad_fields = '' AS accepted
FROM typed
