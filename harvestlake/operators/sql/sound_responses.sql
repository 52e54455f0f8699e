-- The answers with a sound body, whatever their status.
-- uses: response_faults
SELECT * FROM export_responses ANTI JOIN response_faults USING (responseId)
