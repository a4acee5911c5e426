-- Out-of-range measures nulled or clamped.
SELECT table_name, row_id, raw::DECIMAL(13, 3) AS raw_value, clean::DECIMAL(13, 3) AS clean_value,
    raw IS DISTINCT FROM clean AS repaired
FROM (
    SELECT 'territory_performance', territory_id, market_penetration,
        CASE WHEN market_penetration BETWEEN 0 AND 1 THEN market_penetration END
    FROM territory_performance
    UNION ALL
    SELECT 'hcp_targeting', hcp_id, digital_engagement_score,
        CASE WHEN digital_engagement_score BETWEEN 0 AND 100 THEN digital_engagement_score END
    FROM hcp_targeting
    UNION ALL
    SELECT 'prescriptions', prescription_id, copay_amount,
        CASE WHEN copay_amount IS NOT NULL THEN least(greatest(copay_amount, 20.00), 400.99) END
    FROM prescriptions
) measures (table_name, row_id, raw, clean)
