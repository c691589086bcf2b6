-- Newest classifier prediction per normalized deal id.
WITH latest AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY opportunity_id
            ORDER BY scored_at DESC NULLS LAST,
                TRY_CAST(nullif(regexp_extract(model_version, '([0-9]+)', 1), '') AS BIGINT) DESC NULLS LAST,
                win_probability DESC NULLS LAST) AS _rn
        FROM (SELECT * REPLACE (upper(trim(opportunity_id)) AS opportunity_id) FROM ml_predictions)
    )
    WHERE _rn = 1
)
SELECT opportunity_id, prediction_date, model_version, win_probability, win_predicted, probability_band,
    top_positive_factors, top_negative_factors, scored_at AS last_scored_at
FROM latest
