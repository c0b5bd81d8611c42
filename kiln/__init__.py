"""kiln: distributed data preparation, evaluation, time-series and text jobs on Spark.

Every operator takes and returns Spark DataFrames.  Fitted statistics and model
parameters are the only things that reach the Spark driver; everything that
grows with the data stays in partitioned DataFrames.

Layout:

* ``kiln.sources``   -- typed loaders for the raw tables (parsing, de-duplication, quarantine).
* ``kiln.functions`` -- Column-level helpers (seeded hashing, text cleaning, array maths).
* ``kiln.plans``     -- plan shapes Catalyst cannot pick by itself (bucketed global ranks).
* ``kiln.operators`` -- reusable operators: preparation, splits, metrics, scoring, windows, text, images, models.
* ``kiln.streaming`` -- Structured Streaming jobs.
* ``kiln.jobs``      -- end-to-end jobs over the named tables, one function per job.
"""

__version__ = "0.1.0"
