"""DataFrame -> DataFrame operators of the block scoring model."""
