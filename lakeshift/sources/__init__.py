"""Sources: warehouse tables by name, from files, the catalog or JDBC."""
