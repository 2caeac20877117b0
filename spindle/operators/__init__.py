"""DataFrame -> DataFrame operators. They build lazy plans; the caller runs the action."""
