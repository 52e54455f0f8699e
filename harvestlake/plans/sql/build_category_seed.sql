SELECT commodityCode, commodityName,
       if(Category = 'Oil', 'Grain/Seed Oil', Category) AS category, categoryTotalMarker
FROM commodities FULL JOIN category_sheet ON commodityName IS NOT DISTINCT FROM Name
