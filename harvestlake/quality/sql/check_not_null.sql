-- uses: staging_exports
SELECT 'commodityCode' AS columnName, count(*) AS rowCount, count(*) - count(commodityCode) AS failures,
       if(failures > 0, 'warn', 'pass') AS outcome
FROM staging_exports
