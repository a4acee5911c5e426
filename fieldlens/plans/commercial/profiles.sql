-- Each prescriber's first-onboarded master row.
SELECT *
FROM hcp_master
QUALIFY row_number() OVER (
    PARTITION BY hcp_id
    ORDER BY onboarded_date NULLS LAST, hcp_full_name NULLS LAST, email NULLS LAST,
        specialty NULLS LAST, country NULLS LAST, territory_id NULLS LAST, hcp_tier NULLS LAST
) = 1
