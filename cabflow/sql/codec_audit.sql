SELECT path, lower(codec) AS codec, lower(codec) <> 'snappy' AS needs_rewrite FROM raw_listing
