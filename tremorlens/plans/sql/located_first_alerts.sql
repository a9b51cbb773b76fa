-- Each device's first warning with its location at that second.
WITH {stored}, {first_located}
SELECT * FROM alerts
