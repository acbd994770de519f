SELECT (created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney')::DATE AS local_date, insurer,
       count(*) AS responses,
       count(*) FILTER (records > 0) AS usable,
       count(*) FILTER (records = 0 AND status NOT IN ('missing', 'malformed')) AS no_offer,
       count(*) FILTER (status IN ('missing', 'malformed')) AS broken,
       strftime(max(created_at) AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney', '%Y%m%d_%H%M') AS last_stamp
FROM ${quote_response_validation}
JOIN quote_responses ON id = response_id
GROUP BY local_date, insurer
