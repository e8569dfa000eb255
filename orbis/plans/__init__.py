"""Complete jobs: read a folder of tables, return (and where needed write) results."""
