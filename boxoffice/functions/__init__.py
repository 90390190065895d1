"""Column expressions shared by the jobs: text keys, localised numbers and dates.

All of them are built-in Spark expressions, so they run inside whole-stage codegen;
none of them evaluates Python per row.
"""
