-- uses: join_release_state
SELECT commodityCode, marketYear, ifnull(releaseTimeStamp, previousReleaseTimeStamp) AS releaseTimeStamp
FROM join_release_state
