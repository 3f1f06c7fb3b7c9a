"""Jobs: each reads a folder of tables and runs one query.

Every job is a function ``job(spark, root) -> DataFrame`` where ``root`` is a
folder of ``<table>.parquet`` tables. Jobs that must also store results write
them under a fresh run folder (see :func:`comanda.session.run_dir`) and
return the stored copy. Many jobs carry a ``*_SQL`` constant beside them: the
same result stated in plain SQL over views named like the tables, used to
test the job.
"""
