-- Every prescription with the reasons to reject it; empty if there are none.
SELECT *, concat_ws(',',
    CASE WHEN null_hcp THEN 'null_hcp' END,
    CASE WHEN unknown_hcp THEN 'unknown_hcp' END,
    CASE WHEN bad_quantity THEN 'bad_quantity' END) AS reasons
FROM checked_prescriptions
