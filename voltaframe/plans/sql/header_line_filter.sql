SELECT line_id, source_file, line_no FROM usage_lines WHERE contains(line, 'COMMUNITY AREA NAME,CENSUS BLOCK,BUILDING TYPE')
