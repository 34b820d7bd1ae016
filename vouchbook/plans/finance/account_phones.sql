-- The usable phone numbers of each account, reduced to their digits.
SELECT DISTINCT openid AS account_id, regexp_replace(phone_num, '[^0-9]', '', 'g') AS phone
FROM users
WHERE trim(phone, '0') <> ''
