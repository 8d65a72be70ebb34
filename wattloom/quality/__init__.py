"""Data quality reports for the delivered feeds and the datasets built from them."""
