-- Every object of every answer in the shape of the exports; misfits are null.
-- uses: response_elements, response_members
SELECT e.commodityCode,
       max(asInteger) FILTER (memberName = 'countryCode') AS countryCode,
       max(asInteger) FILTER (memberName = 'weeklyExports') AS weeklyExports,
       max(asInteger) FILTER (memberName = 'accumulatedExports') AS accumulatedExports,
       max(asInteger) FILTER (memberName = 'outstandingSales') AS outstandingSales,
       max(asInteger) FILTER (memberName = 'grossNewSales') AS grossNewSales,
       max(asInteger) FILTER (memberName = 'currentMYNetSales') AS currentMYNetSales,
       max(asInteger) FILTER (memberName = 'currentMYTotalCommitment') AS currentMYTotalCommitment,
       max(asInteger) FILTER (memberName = 'nextMYOutstandingSales') AS nextMYOutstandingSales,
       max(asInteger) FILTER (memberName = 'nextMYNetSales') AS nextMYNetSales,
       max(asTime) FILTER (memberName = 'weekEndingDate') AS weekEndingDate,
       max(asInteger) FILTER (memberName = 'unitId') AS unitId,
       e.marketYear,
       responseId,
       string_agg(memberName, ',' ORDER BY memberName) FILTER (declaredAs IS NULL) AS extraMembers
FROM response_elements e LEFT JOIN response_members USING (responseId, recordIndex)
WHERE isObject
GROUP BY e.commodityCode, e.marketYear, responseId, recordIndex
