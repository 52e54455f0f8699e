-- uses: good_records
SELECT * FROM (SELECT * FROM good_records UNION ALL SELECT *, NULL FROM exports)
WHERE commodityCode IS NOT NULL AND countryCode IS NOT NULL AND weekEndingDate IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY commodityCode, marketYear, countryCode, weekEndingDate
    ORDER BY responseId DESC NULLS LAST, weeklyExports DESC NULLS LAST,
             accumulatedExports DESC NULLS LAST, outstandingSales DESC NULLS LAST,
             grossNewSales DESC NULLS LAST, currentMYNetSales DESC NULLS LAST,
             currentMYTotalCommitment DESC NULLS LAST, nextMYOutstandingSales DESC NULLS LAST,
             nextMYNetSales DESC NULLS LAST, unitId DESC NULLS LAST
)
