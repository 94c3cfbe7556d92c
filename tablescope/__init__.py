"""tablescope: profile and analyse uploaded datasets with Spark.

The library is a set of functions from DataFrame to DataFrame on a session the
caller owns.  ``functions`` holds column expressions, ``operators`` the
profiling, roll-up, feature, model and bookkeeping operators, ``sources`` the
readers, stored-file scanners and sinks, ``streaming`` the incremental jobs and
``plans`` the named jobs that read a folder of tables and run one analysis.
"""

__version__ = "0.1.0"
