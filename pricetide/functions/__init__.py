"""Column expressions. Their arguments are column names or SQL expressions, as in ``F.expr``."""
