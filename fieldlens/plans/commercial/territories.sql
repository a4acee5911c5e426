-- Territories with impossible penetration nulled.
SELECT * REPLACE (
    CASE WHEN market_penetration BETWEEN 0 AND 1 THEN market_penetration END AS market_penetration
)
FROM territory_performance
