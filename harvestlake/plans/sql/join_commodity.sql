SELECT e.*, ifnull(commodityName, 'No Commodity Name') AS commodityName, c.unitId AS defaultUnitId
FROM exports e LEFT JOIN commodities c USING (commodityCode)
