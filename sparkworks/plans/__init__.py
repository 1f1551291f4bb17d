"""The jobs, one module per area; each ``*_sql`` module beside a job module
holds DuckDB reference SQL stating what its queries return."""
