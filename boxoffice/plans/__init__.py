"""Whole jobs: each reads the stored tables of one folder and returns its result.

Every public function here takes ``(spark, base)`` where ``base`` is the folder that
holds the tables (``<base>/<name>.parquet``). Jobs that write keep their output in a
store folder under the session's shared checkpoint folder and return what they wrote,
read back.
"""
