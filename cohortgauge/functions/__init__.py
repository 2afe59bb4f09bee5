"""Column expressions. All use Spark built-ins and return null instead of raising on bad input."""
