"""Column expressions. All use Spark built-ins except the HTML parsing and JSON flattening UDFs."""
