SELECT export_id, row_no, cells[list_position(header, 'global_id')] AS global_id,
       cells[list_position(header, 'sent_by')] AS sent_by,
       cells[list_position(header, 'name')] AS name,
       cells[list_position(header, 'additional_cc')] AS additional_cc
FROM (SELECT export_id, grid[1] AS header, unnest(grid[2:]) AS cells,
             unnest(range(1, len(grid))) AS row_no
      FROM valid_exports)
