-- uses: fact_exports
SELECT * FROM fact_exports WHERE categoryTotalMarker IS NULL
