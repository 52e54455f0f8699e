-- uses: good_responses, good_records
WITH versions AS (
    SELECT responseId, fetchedAt, row_number() OVER in_order AS number,
           lead(fetchedAt) OVER in_order AS nextFetch
    FROM good_responses
    WINDOW in_order AS (PARTITION BY commodityCode, marketYear ORDER BY responseId)
), figures AS (
    SELECT commodityCode, marketYear, countryCode, weekEndingDate, responseId,
           CAST(sum(weeklyExports) AS BIGINT) AS figure
    FROM good_records WHERE countryCode IS NOT NULL AND weekEndingDate IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY commodityCode, marketYear, countryCode, weekEndingDate, figure ORDER BY number
    ) AS run
    FROM figures JOIN versions USING (responseId)
)
SELECT commodityCode, marketYear, countryCode, weekEndingDate, min(responseId) AS responseId,
       figure AS weeklyExports, arg_min(fetchedAt, number) AS validFrom,
       arg_max_null(nextFetch, number) AS validTo
FROM runs GROUP BY commodityCode, marketYear, countryCode, weekEndingDate, figure, run
