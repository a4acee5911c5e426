-- Accepted prescriptions with the attributes of their prescriber and territory.
SELECT prescription_id, hcp_id, prescription_date, month, product, quantity, copay_amount, tier,
    country, territory_id, region, market_penetration
FROM accepted
JOIN prescribers USING (hcp_id)
