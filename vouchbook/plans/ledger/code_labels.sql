-- The ledger's codes and the labels under which the reports show them.
SELECT *
FROM (
    VALUES
        ('order_type', 'COMMON', '有效拉新'),
        ('order_type', 'RENEWAL', '续租'),
        ('order_type', 'order_reward', '续租'),
        ('order_type', 'order_add', '特殊补单-首单'),
        ('channel_level', 'standard', '标准'),
        ('channel_level', 'gold', '金牌'),
        ('channel_level', 'diamond', '钻石'),
        ('record_type', 'master', '主记录'),
        ('record_type', 'unbind_rentals', '退租'),
        ('record_type', 'adjustment', '调整单'),
        ('record_type', 'forfeiture', '作废')
) AS known (field_name, code, label)
