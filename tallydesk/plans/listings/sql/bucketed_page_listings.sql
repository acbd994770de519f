SELECT * FROM ${page_listings_report}
