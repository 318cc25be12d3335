"""Job entry points.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables as ``<root>/<table>.parquet``, and returns a DataFrame. Jobs that
write tables put them under :func:`bodega.session.work_dir` for that root.
"""
