-- The readings outside the incomplete edge blocks.
SELECT * FROM finite_readings WHERE data_block_id NOT IN (0, 1, 638, 639)
