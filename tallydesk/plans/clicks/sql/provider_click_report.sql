WITH period_clicks AS (SELECT * FROM ${click_rows} WHERE activity_date >= '2024-04-01' AND activity_date < '2024-04-24')
SELECT * EXCLUDE (month_start) FROM ${report_cells}
