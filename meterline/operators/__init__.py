"""DataFrame -> DataFrame transformations; none of them creates a session or collects rows."""
