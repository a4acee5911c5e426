-- Each grant with every prescriber that it covers.
SELECT user_id, user_role, hcp_id FROM user_grants JOIN prescribers USING (territory_id)
UNION
SELECT user_id, user_role, hcp_id FROM user_grants JOIN prescribers USING (region)
