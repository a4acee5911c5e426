-- The prescriber behind each question as its asker may see them.
SELECT question_id, user_id, hcp_id, coalesce(granted, 'denied') AS access,
    CASE granted WHEN 'clear' THEN hcp_full_name WHEN 'masked' THEN '***' END AS hcp_full_name,
    CASE granted WHEN 'clear' THEN email WHEN 'masked' THEN '***' END AS email,
    CASE WHEN granted IS NOT NULL THEN specialty END AS specialty
FROM rep_questions
LEFT JOIN (
    SELECT user_id, hcp_id, if(bool_or(user_role = 'steward'), 'clear', 'masked') AS granted
    FROM granted_prescribers
    GROUP BY user_id, hcp_id
) USING (user_id, hcp_id)
LEFT JOIN profiles USING (hcp_id)
WHERE hcp_id IS NOT NULL
