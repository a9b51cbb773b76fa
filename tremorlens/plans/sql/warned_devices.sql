-- Distinct devices with a stored warning.
WITH {stored}
SELECT DISTINCT device_id FROM stored_warnings
