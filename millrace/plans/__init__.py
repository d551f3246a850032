"""Complete jobs bound to a folder of input tables.

Every public function with the signature ``(spark, base)`` reads the tables
it needs from the folder ``base`` (``<base>/<table>.parquet``) and returns a
DataFrame; jobs that write files put them in a new folder under the
session's shared checkpoint folder and return what they wrote, read back.
Modules also hold DuckDB SQL stating the same results, used by the tests.
"""
