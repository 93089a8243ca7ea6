-- One row for each official or former name of a province.
SELECT metro AS name, metro AS official_name, iso_code FROM provinces
UNION
SELECT legacy_name, metro, iso_code FROM provinces
