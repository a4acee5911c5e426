-- One row per prescription and rule.
SELECT month, received_at, rule, failed
FROM checked_prescriptions UNPIVOT (failed FOR rule IN (null_hcp, unknown_hcp, bad_quantity))
