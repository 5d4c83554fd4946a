SELECT * FROM catalog_records WHERE regexp_full_match(file_path, 'song-data/A(/[^/]*){3}\.json')
