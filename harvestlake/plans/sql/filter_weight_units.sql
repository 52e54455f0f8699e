-- uses: filter_category_totals
SELECT * FROM filter_category_totals WHERE regexp_matches(unitName, 'pound|ton')
