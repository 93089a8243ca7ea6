-- uses: industrial_replies, plant_directory
SELECT mesurede, n[1] AS temperature, n[2] AS ph, n[3] AS ntu,
    n[4] AS electrical_conductivity, n[5] AS alkalinity,
    fltplt, fltpltnm, address, add_code
FROM (
    SELECT run_utc, fltplt,
        CASE WHEN regexp_full_match(r ->> 'mesurede', '\d{8}')
            THEN try_strptime(r ->> 'mesurede', '%Y%m%d')::DATE END AS mesurede,
        [
            CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN [r ->> 'item1', r ->> 'item3', r ->> 'item5',
                      r ->> 'item7', r ->> 'item9']
        ] AS n
    FROM (SELECT run_utc, fltplt, unnest(records) AS r FROM industrial_replies WHERE feed = 'daily')
)
JOIN plant_directory USING (fltplt)
QUALIFY mesurede IS NULL OR run_utc = min(run_utc) OVER (PARTITION BY mesurede, fltpltnm)
