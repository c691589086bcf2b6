-- Per deal with lines: counts, complexity, sums, discount statistics and clause flags.
WITH lines AS (
    SELECT 
        upper(trim(opportunity_id)) AS opportunity_id, trim(line_item_type) AS line_item_type,
        CAST(gross_amount AS DOUBLE) AS gross_amount, CAST(net_amount AS DOUBLE) AS net_amount,
        CAST(discount_applied_pct AS DOUBLE) AS discount_applied_pct,
        coalesce(CAST(round(CAST(is_negotiated AS DOUBLE)) AS INTEGER), 0) AS is_negotiated
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY _key ORDER BY _order DESC NULLS LAST, line_item_id DESC NULLS LAST, opportunity_id DESC NULLS LAST, product_id DESC NULLS LAST, line_item_name DESC NULLS LAST, line_item_type DESC NULLS LAST, unit_type DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST, gross_amount DESC NULLS LAST, discount_applied_pct DESC NULLS LAST, net_amount DESC NULLS LAST, is_negotiated DESC NULLS LAST, created_date DESC NULLS LAST) AS _rn
        FROM (SELECT *, upper(trim(line_item_id)) AS _key, CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) END AS _order FROM crm_opportunity_line_items)
    )
    WHERE _rn = 1
), per_deal AS (
    SELECT opportunity_id,
        count(*) AS line_item_count,
        count(DISTINCT line_item_type) AS distinct_line_item_types,
        sum(gross_amount) AS total_gross_amount,
        sum(net_amount) AS total_net_amount,
        max(discount_applied_pct) AS max_line_item_discount,
        avg(discount_applied_pct) AS avg_line_item_discount,
        max(CASE WHEN line_item_type ILIKE '%usage rights%' THEN 1 ELSE 0 END) AS has_usage_rights,
        max(CASE WHEN line_item_type ILIKE '%minimum guarantee%' OR line_item_type ILIKE '%mg%' THEN 1 ELSE 0 END)
            AS has_minimum_guarantee,
        sum(is_negotiated)::BIGINT AS negotiated_item_count
    FROM lines
    GROUP BY opportunity_id
)
SELECT opportunity_id, line_item_count, distinct_line_item_types,
    line_item_count * distinct_line_item_types AS deal_complexity_score,
    total_gross_amount, total_net_amount, max_line_item_discount, avg_line_item_discount,
    has_usage_rights, has_minimum_guarantee, negotiated_item_count
FROM per_deal
