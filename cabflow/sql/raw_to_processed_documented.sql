-- needs: processed_documented
SELECT {processed_columns} FROM processed_documented
