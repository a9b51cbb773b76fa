-- Clean (protocol, endpoint) pairs of the subscriber lists.
recipients AS (
    SELECT DISTINCT protocol,
           CASE WHEN protocol = 'email' THEN lower(endpoint) ELSE endpoint END AS endpoint
    FROM (
        SELECT lower(trim(protocol, E' \t\n\r')) AS protocol,
               trim(unnest(string_split(endpoints, ',')), E' \t\n\r') AS endpoint
        FROM subscribers WHERE protocol IS NOT NULL AND endpoints IS NOT NULL)
    WHERE protocol IN ('sms', 'email') AND endpoint <> ''
)
