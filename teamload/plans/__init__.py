"""Jobs of (spark, tables_dir, ...) over stored tables, with DuckDB SQL stating fixed results."""
