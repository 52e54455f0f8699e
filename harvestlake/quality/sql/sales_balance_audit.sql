-- uses: keyed_exports
WITH weeks AS (
    SELECT * FROM (SELECT DISTINCT * FROM keyed_exports)
    QUALIFY count(*) OVER (PARTITION BY commodityCode, countryCode, marketYear, weekEndingDate) = 1
), checks AS (
    SELECT commodityCode, countryCode, marketYear, weekEndingDate, 'commitment' AS checkName,
           currentMYTotalCommitment AS reported, accumulatedExports + outstandingSales AS expected
    FROM weeks
    UNION ALL
    SELECT commodityCode, countryCode, marketYear, w.weekEndingDate, 'outstanding', w.outstandingSales,
           b.outstandingSales + w.currentMYNetSales - w.weeklyExports
    FROM weeks w JOIN weeks b USING (commodityCode, countryCode, marketYear)
    WHERE b.weekEndingDate + INTERVAL 7 DAY = w.weekEndingDate
)
SELECT * FROM checks WHERE reported <> expected
