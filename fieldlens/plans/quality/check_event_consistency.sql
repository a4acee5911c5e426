-- Events that contradict their prescriber's onboarding date or region.
WITH verdicts (rule, hcp_id, failed) AS (
    SELECT 'prescription_before_onboarding', hcp_id, prescription_date < onboarded_date
    FROM prescriptions JOIN prescribers USING (hcp_id)
    UNION ALL
    SELECT 'note_before_onboarding', hcp_id, note_date < onboarded_date
    FROM field_notes JOIN prescribers USING (hcp_id)
    UNION ALL
    SELECT 'note_region_differs', hcp_id, n.region <> p.region
    FROM field_notes n JOIN prescribers p USING (hcp_id)
), rules (rule) AS (
    VALUES ('prescription_before_onboarding'), ('note_before_onboarding'), ('note_region_differs')
)
SELECT rule, count(failed) AS n_checked, count(*) FILTER (failed) AS n_failed,
    count(DISTINCT hcp_id) FILTER (failed) AS n_prescribers,
    n_failed / nullif(n_checked, 0) AS fail_rate
FROM rules
LEFT JOIN verdicts USING (rule)
GROUP BY rule
