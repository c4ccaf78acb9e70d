"""Jobs that load sales from source files into the raw table, the warehouse and the mart."""
