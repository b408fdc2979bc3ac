-- Range A2:J1000 of each sheet as ten text columns.
SELECT sheet, row_no, cells[1] AS col_0, cells[2] AS col_1, cells[3] AS col_2, cells[4] AS col_3, cells[5] AS col_4, cells[6] AS col_5, cells[7] AS col_6, cells[8] AS col_7, cells[9] AS col_8, cells[10] AS col_9
FROM sheet_cells WHERE row_no BETWEEN 2 AND 1000
