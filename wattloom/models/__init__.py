"""Fitted components: invertible target transforms and the models that consume the datasets."""
