"""DataFrame operators that Spark lacks, or whose built-in versions do not handle skewed keys well."""
