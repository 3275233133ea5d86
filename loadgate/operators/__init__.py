"""DataFrame operators used to build checks and imports."""
