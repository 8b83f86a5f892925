-- Every token of every list of times; checkin_time is null where the token is no time.
SELECT business_id, load_date,
       CASE WHEN regexp_full_match(token, '\s*\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\s*')
            THEN try_strptime(trim(token, E' \t\r\n\f'), '%Y-%m-%d %H:%M:%S') END AS checkin_time
FROM (SELECT business_id, load_date, unnest(string_split(date, ',')) AS token FROM checkin)
