-- uses: staging_exports
SELECT staging_exports.*, category, categoryTotalMarker
FROM staging_exports JOIN categories USING (commodityCode)
