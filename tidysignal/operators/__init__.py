"""DataFrame -> DataFrame operators of the signal panel."""
