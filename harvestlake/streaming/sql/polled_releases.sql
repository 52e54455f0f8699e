-- uses: list_records
SELECT commodityCode, marketYear, polledAt, releaseTimeStamp
FROM list_records
WHERE endpoint = 'datareleasedates'
  AND commodityCode IS NOT NULL AND marketYear IS NOT NULL AND releaseTimeStamp IS NOT NULL
