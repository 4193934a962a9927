"""Jobs: read a folder of store tables, run operators, return (and optionally write) results.

Every job takes ``(spark, folder)`` plus keyword parameters and returns a
lazy DataFrame. Jobs that change tables also accept ``out_dir``; when given,
they write their changed tables there (replacing earlier output).
"""
