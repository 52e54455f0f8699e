-- uses: good_records, loadable_responses, plan_changed_slices
WITH loaded AS (
    SELECT * FROM loadable_responses SEMI JOIN plan_changed_slices USING (commodityCode, marketYear)
)
SELECT * FROM exports ANTI JOIN loaded USING (commodityCode, marketYear)
UNION ALL
SELECT * EXCLUDE (responseId) FROM good_records SEMI JOIN loaded USING (responseId)
