"""DataFrame -> DataFrame analyses; each takes its inputs and parameters explicitly."""
