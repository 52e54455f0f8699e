-- The records of all sound list bodies, with the members of any endpoint as columns.
-- uses: list_members, list_bodies
SELECT endpoint, polledAt, soundPoll, chosenPoll,
       max(asInteger) FILTER (memberName = 'commodityCode') AS commodityCode,
       max(asInteger) FILTER (memberName = 'countryCode') AS countryCode,
       max(asInteger) FILTER (memberName = 'regionId') AS regionId,
       max(asInteger) FILTER (memberName = 'unitId') AS unitId,
       max(asInteger) FILTER (memberName = 'marketYear') AS marketYear,
       max(asText) FILTER (memberName IN ('commodityName', 'countryDescription', 'regionName',
                                          'unitNames')) AS label,
       max(asTime) FILTER (memberName = 'marketYearStart') AS marketYearStart,
       max(asTime) FILTER (memberName = 'marketYearEnd') AS marketYearEnd,
       max(asTime) FILTER (memberName = 'releaseTimeStamp') AS releaseTimeStamp
FROM list_bodies JOIN list_members USING (payloadId)
WHERE sound
GROUP BY endpoint, polledAt, soundPoll, chosenPoll, payloadId, recordId
