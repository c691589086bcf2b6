-- Per deal with activities: counts, outcome mix, recency, recent engagement and touch types.
WITH activities AS (
    SELECT 
        upper(trim(opportunity_id)) AS opportunity_id, trim(activity_type) AS activity_type,
        _order AS activity_date,
        CASE WHEN outcome ILIKE '%positive%' THEN 1 ELSE 0 END AS is_positive_outcome,
        CASE WHEN outcome ILIKE '%negative%' THEN 1 ELSE 0 END AS is_negative_outcome
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY _key ORDER BY _order DESC NULLS LAST, activity_id DESC NULLS LAST, opportunity_id DESC NULLS LAST, user_id DESC NULLS LAST, activity_type DESC NULLS LAST, subject DESC NULLS LAST, activity_date DESC NULLS LAST, duration_minutes DESC NULLS LAST, outcome DESC NULLS LAST, is_outbound DESC NULLS LAST, days_since_deal_created DESC NULLS LAST, _ingested_at DESC NULLS LAST) AS _rn
        FROM (SELECT *, upper(trim(activity_id)) AS _key, CASE WHEN regexp_full_match(activity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(activity_date, '%Y-%m-%d') AS DATE) END AS _order FROM crm_activities)
    )
    WHERE _rn = 1
), per_deal AS (
    SELECT opportunity_id,
        count(*) AS total_activities,
        sum(is_positive_outcome)::BIGINT AS total_positive_activities,
        sum(is_negative_outcome)::BIGINT AS total_negative_activities,
        max(activity_date) AS latest,
        count(*) FILTER (WHERE activity_date >= DATE '2024-12-31' - INTERVAL 14 DAY) AS activities_last_14_days,
        count(*) FILTER (WHERE activity_type = 'In-Person Meeting') AS total_meetings,
        count(*) FILTER (WHERE activity_type = 'Phone Call') AS total_calls,
        count(*) FILTER (WHERE activity_type = 'Email') AS total_emails
    FROM activities
    GROUP BY opportunity_id
)
SELECT opportunity_id, total_activities, total_positive_activities, total_negative_activities,
    total_positive_activities / total_activities AS positive_activity_ratio,
    coalesce(latest, DATE '1900-01-01') AS last_activity_date,
    coalesce(CAST(DATE '2024-12-31' - latest AS INTEGER), 999) AS days_since_last_activity,
    activities_last_14_days,
    activities_last_14_days / total_activities AS engagement_score,
    total_meetings, total_calls, total_emails
FROM per_deal
