SELECT line_id, line FROM usage_lines
WHERE line NOT IN (SELECT line FROM usage_lines WHERE contains(line, 'COMMUNITY AREA NAME,CENSUS BLOCK,BUILDING TYPE'))
