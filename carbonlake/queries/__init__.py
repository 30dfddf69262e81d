"""Ready-to-run jobs, each a function of (spark, landing_dir, parameters).

Every function reads the landing folder's tables and returns a DataFrame;
the ones that load tables write into a warehouse folder first and return
what they loaded.  They are thin compositions of ``carbonlake.plans``.
"""
