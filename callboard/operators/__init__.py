"""DataFrame -> DataFrame operators of a board refresh."""
