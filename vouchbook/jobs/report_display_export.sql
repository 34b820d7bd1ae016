-- Every data cell of the three reports as readers see it.
-- uses: city_summary, manager_scorecard, referrers_by_run_date
WITH kpi_lines (report, row_no, second_header, cells) AS (
    SELECT
        'city_summary',
        row_number() OVER (ORDER BY mtd_acquired DESC, city),
        '业务员数量',
        [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM city_summary
    UNION ALL
    SELECT
        'manager_scorecard',
        row_number() OVER (ORDER BY city, mtd_acquired DESC, manager_name),
        '业务员姓名',
        [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM manager_scorecard
),
lines (report, row_no, headers, cells) AS (
    SELECT
        report,
        row_no,
        [
            '城市', second_header, '昨日推荐官人数', '本月至今推荐官人数', '昨日活跃推荐官人数',
            '本月至今活跃推荐官人数', '月净增活跃推荐官人数', '昨日拉新人数', '本月至今拉新人数'
        ],
        cells
    FROM kpi_lines
    UNION ALL
    SELECT
        'referrer_report',
        row_no,
        ['城市', '推荐官', '业务员', '创建时间', '当月拉新', '昨日拉新', '累计拉新'],
        [
            city, referrer_name, manager_name, referrer_created_at::DATE::VARCHAR,
            month_acquired::VARCHAR, yd_acquired::VARCHAR, lifetime_acquired::VARCHAR
        ]
    FROM referrers_by_run_date
    WHERE as_of = DATE '2024-03-15'
)
SELECT
    '20240315' AS run_stamp, report, row_no,
    generate_subscripts(cells, 1)::INT AS column_no,
    unnest(headers) AS header,
    unnest(cells) AS cell
FROM lines
