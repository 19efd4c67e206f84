-- uses: readings, entries
SELECT * FROM entries WHERE pollutant_code IN ('P0', 'P1', 'P2')
