-- uses: landed_lines
SELECT * EXCLUDE (id) FROM landed_lines WHERE status <> 'blank'
