-- uses: country_category_tons
SELECT y.*, b.tons AS previousTons, CASE WHEN b.tons > 0 THEN y.tons / b.tons END AS growthFactor
FROM country_category_tons y
LEFT JOIN country_category_tons b
       ON b.countryName = y.countryName AND b.category IS NOT DISTINCT FROM y.category
      AND b.reportingYear = y.reportingYear - 1
