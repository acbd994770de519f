WITH spans AS ${active_spans}, starts AS (
    SELECT DISTINCT s.product_type, s.product_id, s.active_from
    FROM spans s
    ANTI JOIN spans o
        ON o.product_type = s.product_type AND o.product_id = s.product_id
        AND o.active_from < s.active_from AND o.active_to >= s.active_from
)
SELECT starts.*, nullif(max(active_to), TIMESTAMP 'infinity') AS active_to, count(DISTINCT link_id) AS link_count
FROM spans
ASOF JOIN starts
    ON spans.product_type = starts.product_type AND spans.product_id = starts.product_id
    AND spans.active_from >= starts.active_from
GROUP BY ALL
