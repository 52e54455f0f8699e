-- uses: join_release_state
SELECT *, format('exports/commodityCode/{}/allCountries/marketYear/{}', commodityCode, marketYear)
              AS requestPath
FROM join_release_state
WHERE releaseTimeStamp IS NOT NULL AND releaseTimeStamp IS DISTINCT FROM previousReleaseTimeStamp
