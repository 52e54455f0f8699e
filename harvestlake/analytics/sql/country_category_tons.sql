-- uses: weighed_records
SELECT countryName, category, reportingYear, sum(pounds) * 4.535924e-4 + sum(rest) AS tons
FROM weighed_records GROUP BY ALL
