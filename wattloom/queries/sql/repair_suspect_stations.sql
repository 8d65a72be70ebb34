WITH offers AS (
    SELECT * REPLACE (576 AS latitude), true AS lent,
           list_count([*COLUMNS(* EXCLUDE (data_block_id, latitude, longitude, datetime))]) > 0 AS repaired
    FROM first_observations
    WHERE latitude = 579 AND longitude IN (232, 242)
    UNION ALL
    SELECT *, false, false FROM first_observations
)
SELECT data_block_id, latitude, longitude, datetime,
       arg_max(COLUMNS(* EXCLUDE (data_block_id, latitude, longitude, datetime, lent)), lent::INTEGER)
FROM offers
GROUP BY data_block_id, latitude, longitude, datetime
HAVING NOT bool_and(lent)
