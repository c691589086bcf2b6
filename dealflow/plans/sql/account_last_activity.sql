-- Each account's latest activity date through its deals, else its own recorded date.
WITH accounts AS (
    SELECT _key AS account_id, CASE WHEN regexp_full_match(last_activity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(last_activity_date, '%Y-%m-%d') AS DATE) END AS last_activity_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY _key ORDER BY _order DESC NULLS LAST, account_id DESC NULLS LAST, account_name DESC NULLS LAST, industry DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST, annual_revenue_band DESC NULLS LAST, account_type DESC NULLS LAST, account_tier DESC NULLS LAST, number_of_employees DESC NULLS LAST, is_active DESC NULLS LAST, created_date DESC NULLS LAST, last_activity_date DESC NULLS LAST) AS _rn
        FROM (SELECT *, upper(trim(account_id)) AS _key, CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) END AS _order FROM crm_accounts)
    )
    WHERE _rn = 1
), deals AS (
    SELECT _key AS opportunity_id, upper(trim(account_id)) AS account_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY _key ORDER BY _order DESC NULLS LAST, opportunity_id DESC NULLS LAST, opportunity_name DESC NULLS LAST, account_id DESC NULLS LAST, primary_contact_id DESC NULLS LAST, owner_user_id DESC NULLS LAST, division DESC NULLS LAST, region DESC NULLS LAST, deal_type DESC NULLS LAST, lead_source DESC NULLS LAST, stage DESC NULLS LAST, amount DESC NULLS LAST, discount_pct DESC NULLS LAST, probability_manual DESC NULLS LAST, created_date DESC NULLS LAST, expected_close_date DESC NULLS LAST, close_date_actual DESC NULLS LAST, is_won DESC NULLS LAST, lost_reason DESC NULLS LAST, is_renewal DESC NULLS LAST, fiscal_year DESC NULLS LAST, fiscal_quarter DESC NULLS LAST, is_open DESC NULLS LAST) AS _rn
        FROM (SELECT *, upper(trim(opportunity_id)) AS _key, CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) END AS _order FROM crm_opportunities)
    )
    WHERE _rn = 1
), activities AS (
    SELECT upper(trim(opportunity_id)) AS opportunity_id, _order AS activity_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY _key ORDER BY _order DESC NULLS LAST, activity_id DESC NULLS LAST, opportunity_id DESC NULLS LAST, user_id DESC NULLS LAST, activity_type DESC NULLS LAST, subject DESC NULLS LAST, activity_date DESC NULLS LAST, duration_minutes DESC NULLS LAST, outcome DESC NULLS LAST, is_outbound DESC NULLS LAST, days_since_deal_created DESC NULLS LAST, _ingested_at DESC NULLS LAST) AS _rn
        FROM (SELECT *, upper(trim(activity_id)) AS _key, CASE WHEN regexp_full_match(activity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(activity_date, '%Y-%m-%d') AS DATE) END AS _order FROM crm_activities)
    )
    WHERE _rn = 1
), per_account AS (
    SELECT d.account_id, max(a.activity_date) AS latest
    FROM activities a JOIN deals d ON a.opportunity_id = d.opportunity_id
    GROUP BY d.account_id
)
SELECT c.account_id, coalesce(p.latest, c.last_activity_date) AS last_activity_date
FROM accounts c LEFT JOIN per_account p ON c.account_id = p.account_id
