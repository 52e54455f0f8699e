WITH counts AS (
    SELECT 'external_commodity_data' AS tableName, *
    FROM (UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM exports) ON * EXCLUDE (total))
    UNION ALL SELECT 'external_commodity_ref', *
    FROM (UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM commodities) ON * EXCLUDE (total))
    UNION ALL SELECT 'external_country_ref', *
    FROM (UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM countries) ON * EXCLUDE (total))
    UNION ALL SELECT 'external_region_ref', *
    FROM (UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM regions) ON * EXCLUDE (total))
    UNION ALL SELECT 'external_unit_ref', *
    FROM (UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM units) ON * EXCLUDE (total))
)
SELECT tableName, name AS columnName, total AS rowCount, total - value AS nullCount FROM counts
