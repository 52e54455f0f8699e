-- uses: good_records
SELECT DISTINCT * EXCLUDE (responseId) FROM good_records
