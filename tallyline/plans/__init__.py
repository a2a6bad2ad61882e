"""Jobs and reports, organised by domain.

All modules follow the same pattern. Plain functions are DataFrame transformations; ``start_*``
functions add queries to a :class:`~tallyline.streaming.job.StreamJob`; and functions taking
``(spark, data_dir)`` are entry points that run either kind over the tables in a data directory,
writing any persisted output to a new directory under ``spark.checkpoint.dir``.
"""
