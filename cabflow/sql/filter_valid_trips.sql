-- needs: valid_coded
SELECT {raw_columns} FROM valid_coded
