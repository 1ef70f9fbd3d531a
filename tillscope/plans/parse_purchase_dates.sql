-- Raw purchase time text and its parsed timestamp.
SELECT purchase_date,
       CASE WHEN regexp_full_match(purchase_date,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(replace(purchase_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS purchase_ts
FROM historical_transactions
