-- uses: staged payments pairs mart
SELECT * FROM mart
