WITH tensors AS (
    SELECT data_block_id, flatten(flatten(flatten(x1))) AS x1, flatten(flatten(flatten(x2))) AS x2,
           flatten(flatten(x3)) AS x3, flatten(flatten(y)) AS y, [[weight] FOR weight IN flatten(w)] AS w
    FROM tensor_dataset
), points AS (
    SELECT data_block_id, tensor, unnest(cells) AS channels
    FROM (UNPIVOT tensors ON x1, x2, x3, y, w INTO NAME tensor VALUE cells)
), elements AS (
    SELECT data_block_id, tensor, (generate_subscripts(channels, 1) - 1)::INTEGER AS channel,
           unnest([if(isfinite(element), element, NULL) FOR element IN channels]) AS element
    FROM points
)
SELECT data_block_id, tensor, channel, count(*) AS n_values, count(*) - count(element) AS n_missing,
       min(element) AS min_value, max(element) AS max_value
FROM elements
GROUP BY ALL
