"""Job entry points. Each job reads its input, writes any output, and returns a report as a DataFrame.

``data_dir`` contains the tables defined in ``shelflink.schemas``. A job writes to a new version of its
``out_dir`` (see ``storage.versions``), which defaults to a new directory under ``spark.checkpoint.dir``.
"""
