WITH successions AS (
    SELECT data_block_id, lag(data_block_id) OVER (ORDER BY data_block_id) AS previous_block
    FROM (SELECT DISTINCT data_block_id FROM first_snapshots)
), expected AS (
    SELECT b.data_block_id, county, is_business, product_type, previous_block, eic_count, installed_capacity
    FROM successions b
    JOIN first_snapshots s ON s.data_block_id = b.previous_block
)
SELECT * FROM expected ANTI JOIN first_snapshots USING (data_block_id, county, is_business, product_type)
