SELECT * REPLACE (if(Category = 'Oil', 'Grain/Seed Oil', Category) AS Category) FROM category_sheet
