-- uses: plant_replies
SELECT fltplt, fltpltnm, address, add_code
FROM (
    SELECT nullif(r ->> 'fltplt', '') AS fltplt, nullif(r ->> 'fltpltnm', '') AS fltpltnm
    FROM (SELECT unnest(records) AS r FROM plant_replies)
)
JOIN plant_addresses ON plant_name = fltpltnm
