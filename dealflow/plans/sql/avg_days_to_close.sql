-- Mean days in funnel of won deals per division and per agent.
WITH deals AS (
    SELECT
        _key AS opportunity_id,
        upper(trim(account_id)) AS account_id,
        upper(trim(owner_user_id)) AS owner_user_id,
        coalesce(CASE upper(trim(division))
            WHEN 'TALENTEDGE' THEN 'TalentEdge' WHEN 'CREATIVEMOTION' THEN 'CreativeMotion'
            WHEN 'PULSEMEDIA' THEN 'PulseMedia' WHEN 'BRANDVAULT' THEN 'BrandVault' END,
            trim(division)) AS division,
        amount,
        CAST(round(CAST(is_won AS DOUBLE)) AS INTEGER) AS is_won,
        CAST(round(CAST(fiscal_year AS DOUBLE)) AS INTEGER) AS fiscal_year,
        coalesce(CAST(round(CAST(is_open AS DOUBLE)) AS INTEGER), 0) AS is_open,
        CAST(coalesce(_close, DATE '2024-12-31') - _created AS INTEGER) AS total_days_in_funnel
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY _key
            ORDER BY _created DESC NULLS LAST,
                opportunity_id DESC NULLS LAST, opportunity_name DESC NULLS LAST, account_id DESC NULLS LAST,
                primary_contact_id DESC NULLS LAST, owner_user_id DESC NULLS LAST, division DESC NULLS LAST,
                region DESC NULLS LAST, deal_type DESC NULLS LAST, lead_source DESC NULLS LAST,
                stage DESC NULLS LAST, amount DESC NULLS LAST, discount_pct DESC NULLS LAST,
                probability_manual DESC NULLS LAST, created_date DESC NULLS LAST,
                expected_close_date DESC NULLS LAST, close_date_actual DESC NULLS LAST, is_won DESC NULLS LAST,
                lost_reason DESC NULLS LAST, is_renewal DESC NULLS LAST, fiscal_year DESC NULLS LAST,
                fiscal_quarter DESC NULLS LAST, is_open DESC NULLS LAST) AS _rn
        FROM (
            SELECT *,
                upper(trim(opportunity_id)) AS _key,
                CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) END AS _created,
                CASE WHEN regexp_full_match(close_date_actual, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(close_date_actual, '%Y-%m-%d') AS DATE) END AS _close
            FROM crm_opportunities
        )
    )
    WHERE _rn = 1
)
SELECT 'division' AS grouping, division AS value, count(*) AS won_deals, avg(total_days_in_funnel) AS avg_days_to_close
FROM deals WHERE is_won = 1 GROUP BY division
UNION ALL
SELECT 'agent', owner_user_id, count(*), avg(total_days_in_funnel)
FROM deals WHERE is_won = 1 GROUP BY owner_user_id
