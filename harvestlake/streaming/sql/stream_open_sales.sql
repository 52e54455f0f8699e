-- uses: keyed_exports
SELECT commodityCode, countryCode, weekEndingDate, marketYear, outstandingSales, nextMYOutstandingSales
FROM keyed_exports
WHERE outstandingSales IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY commodityCode, countryCode
    ORDER BY weekEndingDate DESC, marketYear DESC, outstandingSales DESC,
             nextMYOutstandingSales DESC NULLS LAST
)
