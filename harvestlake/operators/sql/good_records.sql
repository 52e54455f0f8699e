-- The records of all good answers, each with its responseId.
-- uses: response_records, good_responses
SELECT * EXCLUDE (extraMembers) FROM response_records SEMI JOIN good_responses USING (responseId)
