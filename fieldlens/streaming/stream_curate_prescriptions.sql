-- Every prescription as accepted or rejected, computed at once.
SELECT prescription_id, hcp_id, product, prescription_date, quantity,
    if(reasons = '', 'accepted', 'rejected') AS status, reasons
FROM prescription_reasons
