-- Each distinct text of the feed that spells a number, with its value.
WITH texts AS (
    SELECT unnest([location.latitude, location.longitude, location.altitude, location.indoor]) AS text
    FROM readings
    UNION
    SELECT unnest(sensordatavalues).value FROM readings
), bare AS (
    SELECT text, lower(trim(text, E' \t\n\r\f')) AS spelling FROM texts
)
SELECT text, TRY_CAST(replace(spelling, '_', '') AS DOUBLE) AS number
FROM bare
WHERE regexp_full_match(
    spelling,
    '[+-]?(nan|inf|infinity|(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?)'
)
