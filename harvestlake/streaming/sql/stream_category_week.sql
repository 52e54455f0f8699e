-- The streamed mart ends up as the batch one.
-- uses: category_week
SELECT * FROM category_week
