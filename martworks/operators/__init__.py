"""DataFrame -> DataFrame operators of the load and its reports."""
