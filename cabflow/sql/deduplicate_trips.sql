-- needs: deduplicated_coded
SELECT {raw_columns} FROM deduplicated_coded
