-- uses: join_commodity
SELECT e.* EXCLUDE (defaultUnitId), ifnull(lower(unitNames), 'no unit name') AS unitName
FROM join_commodity e LEFT JOIN units u ON u.unitId = if(e.unitId IS NULL, defaultUnitId, e.unitId)
