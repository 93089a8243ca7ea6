-- uses: electricity_usage_load
SELECT iso_code, u.*, round_even(house_count * power_use * 100, 0) / 100 AS total_usage
FROM electricity_usage_load u LEFT JOIN provinces p ON p.metro = u.metro
