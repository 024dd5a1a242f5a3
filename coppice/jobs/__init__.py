"""Ready-made jobs on the tables of ``coppice.sources.tables``.

Every job is a function of a session and a data folder that returns a DataFrame. A job that also writes
tables or reports takes an ``output`` folder, which by default lies in the cluster's shared folder.
"""
