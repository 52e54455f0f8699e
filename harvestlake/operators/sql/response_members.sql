-- The last member of each name in every object of an answer, read as its declared type.
-- uses: response_elements
SELECT *,
       CASE WHEN memberName IN ('weekEndingDate', 'dataReleaseDate') THEN 'time'
            WHEN memberName IN ('commodityCode', 'countryCode', 'unitId', 'weeklyExports',
                                'accumulatedExports', 'outstandingSales', 'grossNewSales',
                                'currentMYNetSales', 'currentMYTotalCommitment',
                                'nextMYOutstandingSales', 'nextMYNetSales') THEN 'integer'
       END AS declaredAs,
       CASE WHEN regexp_full_match(content, '-?[0-9]+') THEN try_cast(content AS BIGINT) END AS asInteger,
       CASE WHEN regexp_full_match(content, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(content, '%Y-%m-%dT%H:%M:%S') END AS asTime
FROM (
    SELECT responseId, commodityCode, marketYear, polledAt, recordIndex, m.key AS memberName,
           m.type AS jsonType, m.value ->> '$' AS content
    FROM response_elements, json_each(element) m
    WHERE isObject
    QUALIFY row_number() OVER (PARTITION BY responseId, recordIndex, m.key ORDER BY m.id DESC) = 1
)
