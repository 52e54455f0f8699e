-- uses: response_faults
SELECT * FROM response_faults
WHERE responseId IN (SELECT responseId FROM export_responses WHERE status = 200)
