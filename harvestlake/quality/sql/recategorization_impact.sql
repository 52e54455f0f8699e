-- uses: build_category_seed
WITH old_sets AS (
    SELECT commodityCode, list_sort(list(DISTINCT category)) AS oldSet
    FROM categories WHERE categoryTotalMarker IS NULL AND category IS NOT NULL GROUP BY ALL
), new_sets AS (
    SELECT commodityCode, list_sort(list(DISTINCT category)) AS newSet
    FROM build_category_seed WHERE categoryTotalMarker IS NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT commodityCode, ifnull(oldSet, []) AS oldCategories, ifnull(newSet, []) AS newCategories,
       count(marketYear) AS recordCount, CAST(sum(weeklyExports) AS BIGINT) AS weeklyExports
FROM old_sets FULL JOIN new_sets USING (commodityCode) LEFT JOIN exports USING (commodityCode)
WHERE commodityCode IS NOT NULL AND oldSet IS DISTINCT FROM newSet
GROUP BY ALL
