-- uses: list_records
SELECT commodityCode, marketYear, marketYearStart, marketYearEnd, releaseTimeStamp
FROM list_records
WHERE chosenPoll AND endpoint = 'datareleasedates'
