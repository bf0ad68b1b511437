"""DataFrame -> DataFrame transformations; none of them collects rows or starts a session."""
