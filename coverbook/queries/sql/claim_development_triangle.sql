-- uses: triangle
SELECT * FROM triangle
