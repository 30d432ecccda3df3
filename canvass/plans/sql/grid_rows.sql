SELECT export_id, generate_subscripts(grid, 1)::INT - 1 AS row_no, unnest(grid) AS cells
FROM export_grids
