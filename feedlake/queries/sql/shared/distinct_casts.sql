-- uses: cast_rows
SELECT DISTINCT * FROM cast_rows
