"""Reading the raw export and the star schema; writing tables, reports and JDBC."""
