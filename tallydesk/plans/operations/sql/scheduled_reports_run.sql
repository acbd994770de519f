SELECT *, 'success' AS status, '20240424_0900' AS run_stamp
FROM (
    VALUES ('clicks', 'provider_click_report', (SELECT count(*) FROM ${provider_click_report})),
           ('clicks', 'click_summary_report', (SELECT count(*) FROM ${click_summary_report})),
           ('listings', 'page_listings_report', (SELECT count(*) FROM ${page_listings_report})),
           ('changes', 'change_worklist', (SELECT count(*) FROM ${change_worklist})),
           ('changes', 'change_details', (SELECT count(*) FROM ${change_details}))
) outputs (job, output, row_count)
