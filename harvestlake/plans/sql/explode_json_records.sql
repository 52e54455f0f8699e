-- uses: good_records
SELECT * FROM good_records
