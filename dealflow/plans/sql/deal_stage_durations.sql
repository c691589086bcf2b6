-- Days per open stage and regressions per deal, from the cleaned stage history.
WITH hist AS (
    SELECT 
        upper(trim(opportunity_id)) AS opportunity_id, trim(to_stage) AS to_stage,
        coalesce(CAST(round(CAST(days_in_stage AS DOUBLE)) AS INTEGER),
                 CAST(coalesce(CASE WHEN regexp_full_match(stage_exited_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(stage_exited_date, '%Y-%m-%d') AS DATE) END, DATE '2024-12-31') - _order AS INTEGER)) AS days_in_stage,
        coalesce(CAST(round(CAST(is_regression AS DOUBLE)) AS INTEGER), 0) AS is_regression
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY _key ORDER BY _order DESC NULLS LAST, stage_history_id DESC NULLS LAST, opportunity_id DESC NULLS LAST, from_stage DESC NULLS LAST, to_stage DESC NULLS LAST, stage_entered_date DESC NULLS LAST, stage_exited_date DESC NULLS LAST, days_in_stage DESC NULLS LAST, changed_by_user_id DESC NULLS LAST, is_regression DESC NULLS LAST) AS _rn
        FROM (SELECT *, upper(trim(stage_history_id)) AS _key, CASE WHEN regexp_full_match(stage_entered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(stage_entered_date, '%Y-%m-%d') AS DATE) END AS _order FROM crm_opportunity_stage_history)
    )
    WHERE _rn = 1
)
SELECT opportunity_id,
    sum(CASE WHEN to_stage = 'Lead' THEN coalesce(days_in_stage, 0) ELSE 0 END)::BIGINT AS days_in_lead,
    sum(CASE WHEN to_stage = 'Qualified Lead' THEN coalesce(days_in_stage, 0) ELSE 0 END)::BIGINT AS days_in_qualified,
    sum(CASE WHEN to_stage = 'Opportunity' THEN coalesce(days_in_stage, 0) ELSE 0 END)::BIGINT AS days_in_opportunity,
    sum(CASE WHEN to_stage = 'Negotiation' THEN coalesce(days_in_stage, 0) ELSE 0 END)::BIGINT AS days_in_negotiation,
    sum(is_regression)::BIGINT AS stage_regression_count
FROM hist
GROUP BY opportunity_id
