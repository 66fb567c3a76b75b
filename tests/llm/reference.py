"""Reference SQL over the corpus tables, on DuckDB."""

import duckdb


def duck_sql(base, sql):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    return connection.execute(sql).fetchdf()
