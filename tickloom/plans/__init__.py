"""Jobs that run on a directory of input tables.

Every job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Streaming jobs take a run mode, ``pace``, and by default treat their input as complete.
"""
