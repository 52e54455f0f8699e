SELECT * FROM exports
SEMI JOIN (VALUES (101, 2022), (102, 2022), (1608, 1998)) wanted(commodityCode, marketYear)
USING (commodityCode, marketYear)
