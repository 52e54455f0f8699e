-- uses: good_records, loadable_responses
SELECT * EXCLUDE (responseId) FROM good_records SEMI JOIN loadable_responses USING (responseId)
