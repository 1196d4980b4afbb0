"""DataFrame -> DataFrame operators.  None of them starts a session or collects rows."""
