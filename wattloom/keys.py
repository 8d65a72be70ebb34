"""Key columns shared across all tables."""

# A block is all the data delivered for one target day.
BLOCK = "data_block_id"

# A segment is a class of clients in one county. It has a consumption and a production series.
SEGMENT = ("county", "is_business", "product_type")
SERIES = (*SEGMENT, "is_consumption")

# Keys for a weather point: its coordinates, its grid indices, and the tile that contains it.
POINT = ("latitude", "longitude")
CELL = ("lat_index", "lon_index")
TILE = ("tile_row", "tile_col")

# Zero-based index of an hour within a block's weather hours.
STEP = "elapsed_hours"
