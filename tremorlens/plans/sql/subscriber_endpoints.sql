-- One clean row per distinct (protocol, endpoint).
WITH {recipients}
SELECT * FROM recipients
