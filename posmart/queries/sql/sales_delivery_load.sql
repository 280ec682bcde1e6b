SELECT * EXCLUDE (fate, sold_at) FROM loaded_lines WHERE fate <> 'leaves'
