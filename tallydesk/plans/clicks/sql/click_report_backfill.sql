WITH period_clicks AS (SELECT * FROM ${click_rows} WHERE activity_date IS NOT NULL)
SELECT * FROM ${report_cells}
