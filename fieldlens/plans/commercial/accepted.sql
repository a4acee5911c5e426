-- Prescriptions of a known prescriber with a positive quantity.
SELECT * FROM checked_prescriptions WHERE NOT (null_hcp OR unknown_hcp OR bad_quantity)
