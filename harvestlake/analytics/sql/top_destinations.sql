-- uses: country_category_tons
SELECT category, reportingYear,
       row_number() OVER (PARTITION BY category, reportingYear ORDER BY tons DESC, countryName) AS place,
       countryName, tons, tons / sum(tons) OVER (PARTITION BY category, reportingYear) AS tonsShare
FROM country_category_tons WHERE tons > 0 QUALIFY place <= 10
